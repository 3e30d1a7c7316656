"""Score gaps to the next tier for sellers and products."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.measures import denoised
from marketgauge.functions.scorecard import Dimension, Metric, Scorecard
from marketgauge.operators.scoring import score
from marketgauge.plans.core import Core
from marketgauge.plans.products import compute_product_metrics
from marketgauge.plans.scorecards import PRODUCT_CARD, SELLER_CARD
from marketgauge.plans.sellers import measure_sellers


def seller_score_gaps(
    spark: SparkSession, source_dir: str, *, card: Scorecard = SELLER_CARD
) -> DataFrame:
    """Return each scored seller's gap to the next tier and the metric losing the most points."""
    return compute_score_gaps(measure_sellers(Core(spark, source_dir)), card)


def product_score_gaps(
    spark: SparkSession, source_dir: str, *, card: Scorecard = PRODUCT_CARD
) -> DataFrame:
    """Return each scored product's gap to the next tier and the metric losing the most points."""
    return compute_score_gaps(compute_product_metrics(Core(spark, source_dir)), card)


def compute_score_gaps(metrics_df: DataFrame, card: Scorecard) -> DataFrame:
    """Score each row and return its gap to the next tier and its weakest metric.

    ``points_lost`` is what the overall score would gain if the ``weakest_metric`` ranked best.
    In the top tier, ``points_to_next_tier`` is null.
    """

    def compute_loss(dimension: Dimension, metric: Metric) -> Column:
        points_lost = dimension.weight * (metric.points - metric.points_earned())
        return F.struct(
            denoised(points_lost).alias("points_lost"),
            F.lit(metric.column).alias("weakest_metric"),
            F.col(metric.column).cast("double").alias("metric_value"),
        )

    losses = [
        compute_loss(dim, metric) for dim in card.dimensions for metric in dim.metrics
    ]
    overall = F.col(card.score_column)
    unmet_cutoffs = (
        F.when(denoised(overall) < cutoff, cutoff) for _, cutoff in reversed(card.tiers)
    )
    return (
        score(metrics_df, card)
        .withColumn("worst", F.array_max(F.array(*losses)))
        .select(
            card.key_column,
            card.score_column,
            card.tier_column,
            (F.coalesce(*unmet_cutoffs) - overall).alias("points_to_next_tier"),
            "worst.weakest_metric",
            "worst.metric_value",
            "worst.points_lost",
        )
    )
