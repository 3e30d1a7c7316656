"""Customer retention, churn risk and repeat purchase reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgauge.functions.dates import days_between
from marketgauge.functions.measures import (
    MAX_BAD_REVIEW_SCORE,
    denoised,
    is_bad_review,
    is_late,
    safe_divide,
)
from marketgauge.operators.joins import join_lookup
from marketgauge.operators.scoring import score
from marketgauge.operators.top_lists import top_per_group
from marketgauge.plans.core import Core
from marketgauge.plans.customers import (
    RFM_COLUMNS,
    customer_ratings,
    aggregate_purchases,
    build_orders_with_revenue,
    with_customer_unique_id,
    with_recency,
)
from marketgauge.plans.parcels import order_lines
from marketgauge.plans.scorecards import CUSTOMER_CARD
from marketgauge.plans.views import (
    get_as_of_date,
    with_order_date_metrics,
    get_latest_review_scores,
)


def customer_segment_migration(
    spark: SparkSession, source_dir: str, *, days: int = 90
) -> DataFrame:
    """Count customers by their segment ``days`` ago ('New' if none) and their current segment.

    The earlier segments are computed only from orders placed up to that date.
    """
    core = Core(spark, source_dir)
    as_of_date = get_as_of_date(core.orders)
    in_prior_snapshot = F.col("purchase_date") <= F.date_sub(as_of_date, days)
    snapshots = F.when(in_prior_snapshot, F.lit(["then", "now"])).otherwise(
        F.lit(["now"])
    )
    orders = build_orders_with_revenue(core).withColumn("moment", F.explode(snapshots))
    # Recency ranks don't depend on the reference date, so both snapshots share one as-of date.
    rfm_metrics = with_recency(
        aggregate_purchases(orders, "moment", "customer_id"), as_of_date
    )
    scored = score(
        rfm_metrics.select("moment", "customer_id", *RFM_COLUMNS),
        CUSTOMER_CARD,
        ["moment"],
    )

    is_current = F.col("moment") == "now"
    segment = F.col("customer_segment")
    transitions = scored.groupBy("customer_id").agg(
        F.coalesce(F.max(F.when(~is_current, segment)), F.lit("New")).alias(
            "from_segment"
        ),
        F.max(F.when(is_current, segment)).alias("to_segment"),
        F.max(F.when(is_current, F.col("monetary"))).alias("monetary"),
    )
    from_segment_size = F.sum(F.count("*")).over(Window.partitionBy("from_segment"))
    return transitions.groupBy("from_segment", "to_segment").agg(
        F.count("*").alias("customers"),
        (F.count("*") / from_segment_size).alias("share"),
        F.sum("monetary").alias("monetary"),
    )


def at_risk_high_spenders(
    spark: SparkSession, source_dir: str, *, min_monetary_score: float = 80
) -> DataFrame:
    """Return high spenders in the At Risk segment, with their last order's delay and review."""
    core = Core(spark, source_dir)
    is_high_spender = denoised("monetary_score") >= min_monetary_score
    target_customers = customer_ratings(core).filter(
        (F.col("customer_segment") == "At Risk") & is_high_spender
    )
    last_order = F.max(F.struct("order_purchase_ts", "order_id", "delivery_delay_days"))
    profile_cols = ["customer_id", "recency_days", "monetary", "customer_value_score"]
    last_orders = (
        join_lookup(
            with_order_date_metrics(core.orders),
            target_customers.select(*profile_cols),
            "customer_id",
            "inner",
        )
        .groupBy(*profile_cols)
        .agg(
            last_order["order_id"].alias("order_id"),
            last_order["delivery_delay_days"].alias("delay"),
        )
    )
    return last_orders.join(
        get_latest_review_scores(core.reviews), "order_id", "left"
    ).select(
        *profile_cols,
        F.col("order_id").alias("last_order_id"),
        F.col("delay").alias("last_delay_days"),
        F.col("review_score").alias("last_review_score"),
        (is_late("delay") | is_bad_review()).alias("bad_last_experience"),
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly active customers, retention and revenue by first-purchase month cohort."""
    core = Core(spark, source_dir)
    active_months = (
        with_customer_unique_id(core, build_orders_with_revenue(core))
        .groupBy("customer_unique_id", F.trunc("purchase_date", "month").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy("customer_unique_id")),
        )
    )
    cohort_age = F.months_between("month", "cohort_month").cast("bigint")
    cohorts = active_months.groupBy(
        "cohort_month", cohort_age.alias("months_since")
    ).agg(F.count("*").alias("active_people"), F.sum("revenue").alias("revenue"))
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_people").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_people", cohort_size).select(
        "cohort_month",
        "months_since",
        "active_people",
        "cohort_people",
        safe_divide("active_people", "cohort_people").alias("retention"),
        "revenue",
    )


def product_repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's repeat rate among unique customers and the mean days to repurchase."""
    core = Core(spark, source_dir)
    buyer_keys = ["product_id", "customer_unique_id"]
    purchases = order_lines(core, *buyer_keys, "purchase_date").dropna(
        subset="customer_unique_id"
    )
    days_to_repeat = F.datediff(F.max("purchase_date"), F.min("purchase_date"))
    buyers = (
        top_per_group(purchases, buyer_keys, ["purchase_date"], 2)
        .groupBy(*buyer_keys)
        .agg(F.when(F.count("*") > 1, days_to_repeat).alias("days_to_repeat"))
    )
    return buyers.groupBy("product_id").agg(
        F.count("*").alias("buyers"),
        F.count("days_to_repeat").alias("repeat_buyers"),
        (F.count("days_to_repeat") / F.count("*")).alias("repeat_share"),
        F.avg("days_to_repeat").alias("avg_days_to_repeat"),
    )


def repurchase_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the cumulative repurchase rate by day, grouped by first-order experience.

    Uses the Kaplan-Meier estimator: customers who have not repurchased are right-censored at the
    as-of date, so recent customers don't bias a curve downward. A second order on the same day as
    the first is not a repurchase. ``first_late`` and ``first_bad_review`` are null if unknown.
    """
    core = Core(spark, source_dir)
    orders = with_customer_unique_id(core, with_order_date_metrics(core.orders))
    # The set size is bounded by the number of calendar days, however often a customer orders.
    purchase_dates = F.sort_array(F.collect_set("purchase_date"))
    customers = orders.groupBy("customer_unique_id").agg(
        F.min(F.struct("order_purchase_ts", "order_id", "delivery_delay_days")).alias(
            "first"
        ),
        F.get(purchase_dates, 0).alias("first_date"),
        F.get(purchase_dates, 1).alias("return_date"),
    )
    observations = customers.select("first.*", "first_date", "return_date").withColumn(
        "end_date", F.coalesce("return_date", get_as_of_date(core.orders))
    )
    event_counts = (
        observations.join(get_latest_review_scores(core.reviews), "order_id", "left")
        .groupBy(
            (F.col("delivery_delay_days") > 0).alias("first_late"),
            (F.col("review_score") <= MAX_BAD_REVIEW_SCORE).alias("first_bad_review"),
            days_between("first_date", "end_date").alias("days"),
        )
        .agg(
            F.count("*").alias("people_left"), F.count("return_date").alias("returned")
        )
    )
    curve_window = Window.partitionBy("first_late", "first_bad_review")
    risk_table = event_counts.withColumn(
        "people_left", F.sum("people_left").over(curve_window.orderBy(F.desc("days")))
    )
    survival_prob = F.product(1 - safe_divide("returned", "people_left")).over(
        curve_window.orderBy("days")
    )
    return risk_table.withColumn("return_share", 1 - survival_prob)
