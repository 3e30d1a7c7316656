"""Approximate distinct customer counts from mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgauge.plans.core import Core
from marketgauge.plans.marts import build_sales

# A sketch keeps the 2^14 smallest hashes (128 KB). Counts are exact up to that cardinality and have
# a 0.8% standard error above it.
LOG_SKETCH_SIZE = 14


def category_reach_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts per category.

    The cumulative count uses a union of the monthly sketches, so sales are read once. A theta
    sketch depends only on the set of customers: duplicates and row order don't affect the estimate.
    """
    sales = build_sales(
        Core(spark, source_dir), "category_en", "purchase_date", "customer_id"
    )
    month = F.trunc("purchase_date", "month").alias("month_start")
    monthly = sales.groupBy("category_en", month).agg(
        F.count("*").alias("units"),
        F.theta_sketch_agg(F.xxhash64("customer_id"), LOG_SKETCH_SIZE).alias("sketch"),
    )
    cumulative_window = Window.partitionBy("category_en").orderBy("month_start")
    cumulative_sketch = F.theta_union_agg("sketch", LOG_SKETCH_SIZE).over(
        cumulative_window
    )
    return monthly.select(
        "category_en",
        "month_start",
        "units",
        F.theta_sketch_estimate("sketch").alias("customers"),
        F.theta_sketch_estimate(cumulative_sketch).alias("customers_to_date"),
    )
