"""Medians, quantiles and percent ranks from quantile sketches."""

import math
from bisect import bisect_right

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.measures import freight_per_km
from marketgauge.functions.scorecard import Metric
from marketgauge.operators.joins import join_lookup
from marketgauge.operators.scoring import with_scores
from marketgauge.plans.core import Core
from marketgauge.plans.customers import RFM_COLUMNS, measure_customers
from marketgauge.plans.marts import build_sales
from marketgauge.plans.prices import CATEGORY_PRICE, with_price_position
from marketgauge.plans.products import with_category
from marketgauge.plans.scorecards import CUSTOMER_CARD
from marketgauge.sources.literals import numeric_array_literal
from marketgauge.sources.scratch import stage

# A sketch's relative rank error is at most 1 / ACCURACY.
ACCURACY = 2000

# Number of quantile steps for approximate ranks. Bucketing adds half a step to their error.
RANK_STEPS = 250


def market_median_price_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each product's median price in one shuffle.

    The estimate is an observed price with a rank error of at most 0.05%.
    """
    by_product = Core(spark, source_dir).items.groupBy("product_id")
    return by_product.agg(
        F.count("price").alias("priced_units"),
        _approx_median("price").alias("market_median_price"),
    )


def product_price_position_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate price positions from approximate product medians and their per-category median."""
    core = Core(spark, source_dir)
    by_product = build_sales(core, "product_id", "price").groupBy("product_id")
    medians = by_product.agg(_approx_median("price").alias("median_price"))
    products = stage(with_category(core, medians), "products")
    category_median = _approx_median("median_price").alias(CATEGORY_PRICE)
    categories = stage(
        products.groupBy("category_en").agg(category_median), "categories"
    )
    return with_price_position(join_lookup(products, categories, "category_en"))


def freight_per_km_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate freight-per-km quantiles by category, since very short distances skew the mean."""
    sales = build_sales(
        Core(spark, source_dir), "category_en", "freight_value", "distance_km"
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx("rate", list(probabilities.values()), ACCURACY)
    return (
        sales.select("category_en", freight_per_km().alias("rate"))
        .groupBy("category_en")
        .agg(
            F.count("rate").alias("shipments"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
        .filter(F.col("shipments") > 0)
    )


def customer_scores_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate customer scores to within a third of a point, without a shuffle for ranking.

    Approximates each metric's quantiles in a single pass, then buckets the customers by them.
    """
    customers = measure_customers(Core(spark, source_dir)).select(
        "customer_id", *RFM_COLUMNS
    )
    customers = stage(customers, "customers")
    probabilities = numeric_array_literal(
        (step + 0.5) / RANK_STEPS for step in range(RANK_STEPS)
    )

    def summarize_metric(metric: Metric) -> Column:
        value = F.col(metric.column).cast("double")
        return F.struct(
            F.percentile_approx(value, probabilities, ACCURACY),
            F.count(value),
            F.count("*"),
        )

    summaries = customers.agg(*map(summarize_metric, CUSTOMER_CARD.metrics)).first()
    for metric, summary in zip(CUSTOMER_CARD.metrics, summaries, strict=True):
        customers = _with_approx_percent_rank(customers, metric, summary)
    return with_scores(customers, CUSTOMER_CARD).select(
        "customer_id", *RFM_COLUMNS, *CUSTOMER_CARD.result_columns
    )


def _approx_median(column: str) -> Column:
    return F.percentile_approx(column, 0.5, ACCURACY)


def _with_approx_percent_rank(df: DataFrame, metric: Metric, summary: Row) -> DataFrame:
    """Add a percent rank based on the number of approximate quantiles below the row's value."""
    quantiles, non_null_count, row_count = summary
    if not non_null_count:
        return df.withColumn(metric.rank, F.lit(0.0))

    def estimate_bucket_rank(bound: float) -> float:
        count_below = min(
            round(bisect_right(quantiles, bound) / RANK_STEPS * non_null_count),
            non_null_count - 1,
        )
        return (row_count - non_null_count + count_below) / max(row_count - 1, 1)

    lower_bounds = [-math.inf, *sorted(set(quantiles))]
    splits = [*(math.nextafter(bound, math.inf) for bound in lower_bounds), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=metric.column, outputCol="step"
    ).transform(df)
    rank = F.get(
        numeric_array_literal(map(estimate_bucket_rank, lower_bounds)),
        F.col("step").cast("int"),
    )
    return bucketed.withColumn(metric.rank, F.coalesce(rank, F.lit(0.0))).drop("step")
