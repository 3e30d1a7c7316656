"""Quarterly seller and product tier history, scored on a trailing window (one year by default)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgauge.functions.measures import round_score
from marketgauge.functions.scorecard import Scorecard
from marketgauge.plans.core import Core
from marketgauge.plans.products import score_products_by_period
from marketgauge.plans.scorecards import PRODUCT_CARD, SELLER_CARD
from marketgauge.plans.sellers import score_sellers_by_period
from marketgauge.plans.views import with_order_date_metrics


def seller_tier_history(
    spark: SparkSession,
    source_dir: str,
    *,
    quarters: int = 4,
    card: Scorecard = SELLER_CARD
) -> DataFrame:
    """Rescore all sellers for each quarter with orders, over a trailing window of ``quarters``.

    ``previous_tier`` is null unless the seller was also scored in the preceding quarter.
    """
    core = Core(spark, source_dir)
    scored = score_sellers_by_period(core, _scoring_quarters(core, quarters), card)
    return _build_tier_history(scored, card, "orders_served")


def product_tier_history(
    spark: SparkSession,
    source_dir: str,
    *,
    quarters: int = 4,
    card: Scorecard = PRODUCT_CARD
) -> DataFrame:
    """Rescore all products for each quarter with orders, over a trailing window of ``quarters``.

    Median prices, the evidence threshold and the ranks are all evaluated within that window.
    ``previous_tier`` is null unless the product was also scored in the preceding quarter.
    """
    core = Core(spark, source_dir)
    scored = score_products_by_period(core, _scoring_quarters(core, quarters), card)
    rounded = scored.withColumn(card.score_column, round_score(card.score_column))
    return _build_tier_history(rounded, card, "units_sold")


def _scoring_quarters(core: Core, quarters: int) -> Column:
    """Return the start dates of the non-empty quarters whose trailing window includes the order."""
    quarter = F.trunc("purchase_date", "quarter")
    candidates = F.array(
        *(F.add_months(quarter, 3 * offset) for offset in range(quarters))
    )
    active_quarters = F.lit(
        with_order_date_metrics(core.orders).agg(F.collect_set(quarter)).first()[0]
    )
    return F.array_intersect(candidates, active_quarters)


def _build_tier_history(
    scored: DataFrame, card: Scorecard, evidence_col: str
) -> DataFrame:
    window = Window.partitionBy(card.key_column).orderBy("period")
    is_consecutive = F.lag("period").over(window) == F.add_months("period", -3)
    return scored.select(
        F.col("period").alias("quarter_start"),
        card.key_column,
        evidence_col,
        card.score_column,
        card.tier_column,
        F.when(is_consecutive, F.lag(card.tier_column).over(window)).alias(
            "previous_tier"
        ),
    )
