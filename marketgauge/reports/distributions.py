"""Distributions of sellers, products, customers and sales across scores and tiers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgauge.concurrency import run_concurrently
from marketgauge.functions.measures import denoised, weighted_mean
from marketgauge.operators.joins import join_lookup, union_all
from marketgauge.operators.scoring import score
from marketgauge.plans.core import Core
from marketgauge.plans.marts import build_sales
from marketgauge.plans.prices import (
    CATEGORY_PRICE,
    with_category_price,
    with_price_position,
)
from marketgauge.plans.products import aggregate_product_metrics
from marketgauge.plans.score_tables import SCORE_TABLES, to_common_schema
from marketgauge.plans.scorecards import PRODUCT_CARD, UNSCORED
from marketgauge.sources.scratch import stage


def tier_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the size, share and score range of every tier in each of the three score tables."""
    table_size = F.sum(F.count("*")).over(Window.partitionBy("score_table"))
    return (
        _compute_all_scores(spark, source_dir)
        .groupBy("score_table", "tier")
        .agg(
            F.count("*").alias("members"),
            (F.count("*") / table_size).alias("share"),
            F.min("score").alias("min_score"),
            F.avg("score").alias("avg_score"),
            F.max("score").alias("max_score"),
        )
    )


def score_histogram(
    spark: SparkSession, source_dir: str, *, bin_width: int = 5
) -> DataFrame:
    """Return a histogram for each score table, including empty bins. The last bin includes 100."""
    last_bin_start = 99 // bin_width * bin_width
    bin_start = F.least(
        F.floor(denoised("score") / bin_width) * bin_width, F.lit(last_bin_start)
    )
    binned = _compute_all_scores(spark, source_dir).select(
        "score_table", bin_start.alias("bin_start"), F.lit(1).alias("members")
    )
    empty_bins = spark.range(0, 100, bin_width, numPartitions=1).select(
        F.explode(F.lit(list(SCORE_TABLES))).alias("score_table"),
        F.col("id").alias("bin_start"),
        F.lit(0).alias("members"),
    )
    table_window = Window.partitionBy("score_table")
    running_total, total = (
        F.sum("members").over(w)
        for w in (table_window.orderBy("bin_start"), table_window)
    )
    return (
        binned.unionByName(empty_bins)
        .groupBy("score_table", "bin_start")
        .agg(F.sum("members").alias("members"))
        .withColumn("cumulative_share", F.try_divide(running_total, total))
    )


def revenue_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate all sales by seller tier and product tier to show exposure to the risky tiers."""
    core = Core(spark, source_dir)

    def build_tier_lookup(name: str) -> DataFrame:
        card = SCORE_TABLES[name].card
        ratings = SCORE_TABLES[name].ratings(core)
        return stage(ratings.select(card.key_column, card.tier_column), "tiers")

    sales = build_sales(
        core, "order_id", "seller_id", "product_id", "price", "review_score"
    )
    for name, tier_lookup in run_concurrently(
        spark, build_tier_lookup, ["seller_scores", "product_scores"]
    ).items():
        sales = join_lookup(sales, tier_lookup, SCORE_TABLES[name].card.key_column)
    tier_cols = ["seller_tier", "product_tier"]
    return (
        sales.fillna(UNSCORED, tier_cols)
        .groupBy(*tier_cols)
        .agg(
            F.count("*").alias("units"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("price").alias("revenue"),
            F.avg("review_score").alias("avg_review"),
        )
    )


def category_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise product counts, scores, and median, lowest and highest prices per category.

    Uncategorised products also get a row, but their prices are not benchmarked against its median.
    """
    products = with_category_price(aggregate_product_metrics(Core(spark, source_dir)))
    scored = score(with_price_position(products), PRODUCT_CARD)
    scores = scored.select("product_id", "overall_product_score", "product_tier")
    tier = F.col("product_tier")
    return (
        products.join(scores, "product_id", "left")
        .groupBy("category_en")
        .agg(
            F.count("*").alias("products"),
            F.sum("units_sold").alias("units_sold"),
            F.count(tier).alias("scored_products"),
            F.avg("overall_product_score").alias("avg_score"),
            F.count_if(tier == "HERO").alias("hero_products"),
            weighted_mean(tier.eqNullSafe("RISKY"), "units_sold").alias(
                "risky_unit_share"
            ),
            F.max(CATEGORY_PRICE).alias(CATEGORY_PRICE),
            F.min("median_price").alias("lowest_median_price"),
            F.max("median_price").alias("highest_median_price"),
        )
    )


def _compute_all_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    core = Core(spark, source_dir)

    def compute_scores(name: str) -> DataFrame:
        return to_common_schema(name, SCORE_TABLES[name].ratings(core))

    return union_all(run_concurrently(spark, compute_scores, SCORE_TABLES).values())
