"""What-if scoring scenarios. Each job computes the metrics once and rescores them per scenario."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.measures import total, round_score
from marketgauge.functions.scorecard import Metric
from marketgauge.operators.ranking import neutral_percent_rank, percent_rank
from marketgauge.operators.scoring import score, with_metric_ranks, with_scores
from marketgauge.plans.core import Core
from marketgauge.plans.products import compute_product_metrics
from marketgauge.plans.scorecards import PRODUCT_CARD, SELLER_CARD
from marketgauge.plans.sellers import measure_sellers


class WeightScenario(NamedTuple):
    """Weights for the five product dimensions, and revenue's share of the popularity score."""

    name: str
    weights: Sequence[float]
    revenue_share: float = 0.0


WEIGHT_SCENARIOS = (
    WeightScenario("base", PRODUCT_CARD.weights),
    WeightScenario("equal", (0.2, 0.2, 0.2, 0.2, 0.2)),
    WeightScenario("quality", (0.05, 0.50, 0.30, 0.10, 0.05)),
    WeightScenario("revenue", PRODUCT_CARD.weights, revenue_share=0.5),
)


def seller_scores_neutral_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score sellers with null metrics ranked as average, alongside their standard tier."""
    metrics = SELLER_CARD.metrics
    sellers = measure_sellers(Core(spark, source_dir)).filter(
        SELLER_CARD.has_evidence()
    )
    rank_rules = F.struct(
        percent_rank().alias("standard"), neutral_percent_rank().alias("neutral")
    )
    dual_rank_metrics = [
        replace(metric, rank=f"both_{metric.rank}") for metric in metrics
    ]

    def score_with_rule(df: DataFrame, rule: str) -> DataFrame:
        ranks = {metric.rank: F.col(f"both_{metric.rank}.{rule}") for metric in metrics}
        return with_scores(df.withColumns(ranks), SELLER_CARD)

    standard = score_with_rule(
        with_metric_ranks(sellers, dual_rank_metrics, rule=rank_rules), "standard"
    )
    neutral = score_with_rule(
        standard.withColumnRenamed("seller_tier", "standard_tier"), "neutral"
    )
    null_count = total(F.isnull(metric.column).cast("bigint") for metric in metrics)
    return neutral.select(
        "seller_id",
        null_count.alias("null_metrics"),
        *SELLER_CARD.result_columns,
        "standard_tier",
    )


def product_weight_scenarios(
    spark: SparkSession,
    source_dir: str,
    *,
    scenarios: Sequence[WeightScenario] = WEIGHT_SCENARIOS,
) -> DataFrame:
    """Rescore products under each weight scenario and flag changes from their standard tier."""
    scored = score(compute_product_metrics(Core(spark, source_dir)), PRODUCT_CARD)
    # Rank revenue separately: ranking it with floating-point metrics would lose its exact type.
    scored = with_metric_ranks(scored, [Metric("revenue", "pr_revenue")])

    def score_scenario(scenario: WeightScenario) -> Column:
        card = PRODUCT_CARD.tuned(scenario.weights)
        adjustment = scenario.revenue_share * (
            100 * F.col("pr_revenue") - F.col("popularity_score")
        )
        scenario_score = card.overall() + adjustment * card.weight_of(
            "popularity_score"
        )
        return F.struct(
            F.lit(scenario.name).alias("scenario"), scenario_score.alias("score")
        )

    results = F.array(
        *(score_scenario(WeightScenario(*scenario)) for scenario in scenarios)
    )
    tier = PRODUCT_CARD.tier(F.col("score"))
    return scored.select("product_id", "product_tier", F.inline(results)).select(
        "scenario",
        "product_id",
        "score",
        tier.alias("product_tier"),
        (tier != F.col("product_tier")).alias("tier_changed"),
    )


def product_threshold_scenarios(
    spark: SparkSession, source_dir: str, *, thresholds: Sequence[int] = (1, 5, 20, 50)
) -> DataFrame:
    """Score products at each minimum-units threshold, ranking only among those that meet it."""
    products = compute_product_metrics(Core(spark, source_dir))
    threshold_array = F.lit(sorted(set(thresholds))).cast("array<bigint>")
    candidates = products.withColumn("min_units", F.explode(threshold_array))
    eligible = candidates.filter(F.col("units_sold") >= F.col("min_units"))
    return score(eligible, PRODUCT_CARD.tuned(min_evidence=1), ["min_units"]).select(
        "min_units",
        "product_id",
        "units_sold",
        round_score("overall_product_score").alias("overall_product_score"),
        "product_tier",
    )
