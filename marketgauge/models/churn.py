"""Churn prediction, a model-based counterpart to the At Risk segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.models.classification import log_transform, fit_predict
from marketgauge.plans.core import Core
from marketgauge.plans.customers import (
    build_orders_with_revenue,
    with_customer_unique_id,
)
from marketgauge.plans.views import get_as_of_date


def customer_churn_model(
    spark: SparkSession,
    source_dir: str,
    *,
    horizon_days: int = 180,
    pending: bool = False
) -> DataFrame:
    """Predict each customer's probability of placing no order in the last ``horizon_days``.

    Features use only orders before that window. The model is trained one horizon earlier, where
    the outcome was already known at the cutoff. ``churned`` is the actual outcome, for evaluation
    only. With ``pending``, predict the next ``horizon_days`` instead; ``churned`` is then null.
    """
    core = Core(spark, source_dir).with_packed_ids()
    cutoff = get_as_of_date(core.orders, 0 if pending else horizon_days)
    snapshot_date = F.when(
        F.col("for_training"), F.date_sub(cutoff, horizon_days)
    ).otherwise(cutoff)
    age_days = F.datediff(snapshot_date, "purchase_date")
    is_past = age_days >= 0
    dataset = (
        with_customer_unique_id(core, build_orders_with_revenue(core))
        .withColumn("for_training", F.explode(F.lit([True, False])))
        .groupBy("customer_unique_id", "for_training")
        .agg(
            F.count_if(is_past).alias("orders"),
            F.count_if(age_days.between(0, horizon_days - 1)).alias("recent_orders"),
            F.min(F.when(is_past, age_days)).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            F.sum(F.when(is_past, F.col("revenue"))).alias("spending"),
            (~F.bool_or(age_days.between(-horizon_days, -1))).alias("churned"),
        )
        .filter(F.col("orders") > 0)
        .withColumn(
            "label", F.when(F.col("for_training"), F.col("churned").cast("int"))
        )
        .withColumn("churned", F.when(F.lit(not pending), F.col("churned")))
    )
    numeric_columns = [
        "orders",
        "recent_orders",
        "recency_days",
        "tenure_days",
        "spending",
    ]
    features = {
        "came_back": F.col("orders") > 1,
        **{name: log_transform(name) for name in numeric_columns},
    }
    return fit_predict(
        dataset, ["customer_unique_id", "churned"], features, "churn_probability"
    )
