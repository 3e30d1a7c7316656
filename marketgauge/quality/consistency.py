"""Cross-table completeness and consistency checks for issues that distort the marts and scores."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.measures import safe_divide
from marketgauge.plans.core import Core
from marketgauge.plans.parcels import parcels
from marketgauge.plans.prices import aggregate_price_points, with_median_price
from marketgauge.sources.scratch import stage


def distance_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down sales by customer and seller geocoding status to explain missing distances.

    The status is 'unknown', 'no_zip', 'no_centroid' or 'located'. Only sales where both parties
    are located contribute to the shipping scores.
    """

    def geocoding_status(party: str) -> Column:
        return (
            F.when(F.isnull(f"{party}_known"), "unknown")
            .when(F.isnull(f"{party}_zip"), "no_zip")
            .when(F.isnull(f"{party}_lat") | F.isnull(f"{party}_lng"), "no_centroid")
            .otherwise("located")
            .alias(f"{party}_side")
        )

    core = Core(spark, source_dir)
    parties = ("customer", "seller")
    location_cols = [
        f"{party}_{suffix}"
        for party in parties
        for suffix in ("known", "zip", "lat", "lng")
    ]
    coverage = (
        parcels(core, "seller_id", "units", *location_cols)
        .groupBy(*map(geocoding_status, parties))
        .agg(
            F.sum("units").alias("units"),
            F.count_distinct("seller_id").alias("sellers"),
        )
    )
    coverage = stage(coverage, "coverage")
    return coverage.withColumn(
        "share", F.col("units") / coverage.agg(F.sum("units")).scalar()
    )


def payment_reconciliation(
    spark: SparkSession, source_dir: str, *, tolerance: float = 0.01
) -> DataFrame:
    """Return orders with no items, no payment, or a payment mismatch above ``tolerance``."""

    def zero_if_null(column: str) -> Column:
        return F.coalesce(column, F.lit(0))

    core = Core(spark, source_dir)
    charges = core.items.select(
        "order_id",
        (zero_if_null("price") + zero_if_null("freight_value")).alias("owed"),
    )
    payments = core.payments.select(
        "order_id", zero_if_null("payment_value").alias("paid")
    )
    # Sum signed amounts, because subtracting two 38-digit totals would drop the ninth decimal.
    balance = F.sum(F.coalesce("paid", -F.col("owed")))
    totals = (
        charges.unionByName(payments, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.sum("owed").alias("item_total"),
            F.sum("paid").alias("payment_total"),
            F.when((F.count("owed") > 0) & (F.count("paid") > 0), balance).alias(
                "difference"
            ),
        )
    )
    threshold = F.lit(Decimal(str(tolerance)))
    finding = (
        F.when(F.isnull("item_total"), "no_items")
        .when(F.isnull("payment_total"), "no_payment")
        .when(F.col("difference") > threshold, "overpaid")
        .when(F.col("difference") < -threshold, "underpaid")
    )
    return totals.withColumn("finding", finding).filter(F.isnotnull("finding"))


def price_outliers(
    spark: SparkSession, source_dir: str, *, factor: int = 20
) -> DataFrame:
    """Return prices at least ``factor`` times above or below the product median (likely typos).

    A single outlier can dominate a seller's price index or a customer's spending rank.
    ``excess_revenue`` is the revenue beyond what the same units would earn at the median price.
    """
    core = Core(spark, source_dir)
    price = F.col("price")
    median = F.col("median_price")
    is_outlier = (median > 0) & (
        (price >= median * factor) | (price * factor <= median)
    )
    outliers = with_median_price(
        core, aggregate_price_points(core.items, "seller_id")
    ).filter(is_outlier)
    return outliers.withColumns(
        {
            "price_factor": safe_divide("price", "median_price"),
            "excess_revenue": (price - median).cast("double") * F.col("units"),
        }
    ).withColumnRenamed("median_price", "market_median_price")
