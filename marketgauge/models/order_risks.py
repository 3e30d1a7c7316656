"""Predict bad reviews and late deliveries for recent orders from historical outcomes.

By default a model is backtested: it scores recent orders with a known outcome, which is returned
but never used as a label or feature. With ``pending``, it trains on all known outcomes and scores
the recent orders that have no outcome yet.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.dates import days_between
from marketgauge.functions.measures import is_bad_review, is_late
from marketgauge.models.classification import (
    log_transform,
    fit_predict,
    with_target_encoding,
)
from marketgauge.plans.core import Core
from marketgauge.plans.parcels import group_items_by_order, with_sales_columns
from marketgauge.plans.views import get_as_of_date
from marketgauge.sources.scratch import stage

RECENT_DAYS = 120


def bad_review_model(
    spark: SparkSession,
    source_dir: str,
    *,
    recent_days: int = RECENT_DAYS,
    pending: bool = False
) -> DataFrame:
    """Predict the bad-review probability of each recent reviewed order, for proactive support.

    Features cover delivery, distance, order size, and target-encoded sellers and products.
    """
    dataset = _build_order_dataset(
        Core(spark, source_dir).with_packed_ids(),
        outcome=F.when(F.isnotnull("review_score"), is_bad_review()),
        recent_days=recent_days,
        pending=pending,
        order_columns=["review_score", "delivery_delay_days"],
        records={
            "seller_record": F.col("seller_id"),
            "product_record": F.col("product_id"),
        },
    )
    features = {
        "undelivered": F.isnull("delivery_delay_days"),
        "late": is_late(),
        "days_late": log_transform("delivery_delay_days"),
        "seller_record": F.col("seller_record"),
        "product_record": F.col("product_record"),
        **_size_features(),
    }
    predictions = fit_predict(
        dataset, ["order_id", "outcome"], features, "bad_probability"
    )
    return predictions.withColumnRenamed("outcome", "is_bad")


def late_delivery_model(
    spark: SparkSession,
    source_dir: str,
    *,
    recent_days: int = RECENT_DAYS,
    pending: bool = False
) -> DataFrame:
    """Predict the late-delivery probability of each recent delivered order, as of purchase time.

    Features cover promised lead time, distance, order size, and target-encoded sellers,
    destination state and week of the year.
    """
    encoding_keys = {
        "seller_record": F.col("seller_id"),
        "destination_record": F.col("customer_state"),
        "season_record": F.weekofyear("purchase_date"),
    }
    dataset = _build_order_dataset(
        Core(spark, source_dir).with_packed_ids(),
        outcome=F.when(F.isnotnull("delivery_delay_days"), is_late()),
        recent_days=recent_days,
        pending=pending,
        order_columns=[
            "delivery_delay_days",
            "estimated_delivery_ts",
            "customer_state",
        ],
        records=encoding_keys,
    )
    features = {
        "days_promised": days_between("purchase_date", "estimated_delivery_ts"),
        **{name: F.col(name) for name in encoding_keys},
        **_size_features(),
    }
    predictions = fit_predict(
        dataset, ["order_id", "outcome"], features, "late_probability"
    )
    return predictions.withColumnRenamed("outcome", "is_late")


def _build_order_dataset(
    core: Core,
    outcome: Column,
    recent_days: int,
    pending: bool,
    order_columns: Sequence[str],
    records: dict[str, Column],
) -> DataFrame:
    """Build one row per order to train on or score; training rows have ``outcome`` as ``label``."""
    line_keys = ["seller_id", "product_id"]
    order_attributes = ["purchase_date", *order_columns]
    amount_columns = ["units", "price", "freight"]
    order_lines = group_items_by_order(core, *line_keys).agg(
        F.count("*").alias("units"),
        F.sum("price").cast("double").alias("price"),
        F.sum("freight_value").cast("double").alias("freight"),
    )
    is_historical = F.col("purchase_date") <= get_as_of_date(core.orders, recent_days)
    label = F.when(is_historical | F.lit(pending), outcome.cast("int"))
    order_lines = (
        with_sales_columns(
            core,
            order_lines,
            "order_id",
            *line_keys,
            *order_attributes,
            *amount_columns,
            "distance_km",
        )
        .withColumns({"outcome": outcome, "label": label})
        .filter(F.isnotnull("outcome") | (~is_historical & F.lit(pending)))
    )
    encoded = with_target_encoding(
        stage(order_lines, "order-lines"), "order_id", records
    )
    return encoded.groupBy("order_id", *order_attributes, "outcome", "label").agg(
        F.max("distance_km").alias("distance_km"),
        *(F.sum(name).alias(name) for name in amount_columns),
        *(F.avg(name).alias(name) for name in records),
    )


def _size_features() -> dict[str, Column]:
    return {
        "distance_km": F.col("distance_km"),
        "distance_unknown": F.isnull("distance_km"),
        **{name: log_transform(name) for name in ("units", "price", "freight")},
    }
