"""Detect market-wide distribution drift in the score inputs, which percent ranks cannot show."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.measures import denoised, freight_per_km
from marketgauge.operators.running_counts import (
    numeric_cell_id,
    compute_exclusive_prefix_sums,
)
from marketgauge.plans.core import Core
from marketgauge.plans.marts import build_sales
from marketgauge.sources.scratch import stage

COMPARISON_KEYS = ["month_start", "metric"]
COMPARISON_PERIODS = ("month", "baseline")


def score_input_drift(
    spark: SparkSession, source_dir: str, *, months: int = 12
) -> DataFrame:
    """Compare each month's prices, delays, reviews and freight rates with the preceding ``months``.

    ``drift`` is the exact Kolmogorov-Smirnov distance: the maximum difference between the two
    periods' empirical CDFs. Only distinct values are sorted, and never in a single task.
    """
    metric_cols = ["price", "delivery_delay_days", "review_score"]
    sales = build_sales(
        Core(spark, source_dir),
        "purchase_date",
        *metric_cols,
        "freight_value",
        "distance_km",
    )
    metrics = {name: F.col(name).cast("double") for name in metric_cols}
    metrics["freight_per_km"] = denoised(freight_per_km())
    value_counts = (
        sales.withColumns(metrics)
        .unpivot(
            F.trunc("purchase_date", "month").alias("own"),
            list(metrics),
            "metric",
            "value",
        )
        .dropna()
        .groupBy("own", "metric", "value")
        .count()
    )
    month_offset = F.col("ahead")
    count = F.col("count")
    exploded_counts = stage(value_counts, "monthly-values").withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(months)))
    )
    period_counts = exploded_counts.withColumns(
        {
            "month_start": F.add_months("own", month_offset),
            "month": F.when(month_offset == 0, count).otherwise(0),
            "baseline": F.when(month_offset > 0, count).otherwise(0),
        }
    )
    sample_sizes = (
        F.sum(period).alias(f"{period}_values") for period in COMPARISON_PERIODS
    )
    totals = period_counts.groupBy(*COMPARISON_KEYS).agg(*sample_sizes)
    # Small enough to broadcast: four rows per calendar month.
    totals = F.broadcast(
        stage(totals.filter("month_values > 0 AND baseline_values > 0"), "totals")
    )

    frequencies = (
        period_counts.join(totals, COMPARISON_KEYS, "left_semi")
        .groupBy(*COMPARISON_KEYS, "value")
        .agg(*(F.sum(period).alias(period) for period in COMPARISON_PERIODS))
        .withColumns({f"{period}_here": F.col(period) for period in COMPARISON_PERIODS})
        .withColumn("cell", numeric_cell_id("value"))
    )
    prefix_sums = compute_exclusive_prefix_sums(
        frequencies, COMPARISON_KEYS, "value", COMPARISON_PERIODS
    ).join(totals, COMPARISON_KEYS)

    def ecdf(period: str) -> Column:
        return (F.col(period) + F.col(f"{period}_here")) / F.col(f"{period}_values")

    def median(period: str) -> Column:
        return F.min(F.when(ecdf(period) >= 0.5, F.col("value"))).alias(
            f"{period}_median"
        )

    drift = F.max(F.abs(ecdf("month") - ecdf("baseline"))).alias("drift")
    return prefix_sums.groupBy(*totals.columns).agg(
        *map(median, COMPARISON_PERIODS), drift
    )
