"""Registry of the three score tables, for jobs that process them uniformly."""

from collections.abc import Callable
from copy import copy
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgauge.functions.scorecard import Scorecard
from marketgauge.operators.row_counter import RowCounter
from marketgauge.plans.core import Core
from marketgauge.plans.customers import customer_ratings, score_customers
from marketgauge.plans.parcels import materialize_order_lines
from marketgauge.plans.products import product_ratings, score_products
from marketgauge.plans.scorecards import CUSTOMER_CARD, PRODUCT_CARD, SELLER_CARD
from marketgauge.plans.sellers import score_sellers, seller_ratings


class ScoreTable(NamedTuple):
    """A score table's default scorecard, scoring function and reader for reports."""

    card: Scorecard
    compute: Callable[[Core, Scorecard], DataFrame]
    ratings: Callable[[Core], DataFrame]


SCORE_TABLES = {
    "seller_scores": ScoreTable(SELLER_CARD, score_sellers, seller_ratings),
    "product_scores": ScoreTable(PRODUCT_CARD, score_products, product_ratings),
    "customer_scores": ScoreTable(CUSTOMER_CARD, score_customers, customer_ratings),
}


def prepare_for_scoring(core: Core) -> Core:
    """Return a ``Core`` with packed IDs and order lines materialized once for all scores."""
    packed_core = core.with_packed_ids()
    materialize_order_lines(packed_core)
    return packed_core


def prepare_shared_order_lines(core: Core) -> dict[str, Core]:
    """Materialize order lines for product scoring and map each score table to its input ``Core``.

    Seller and customer scoring reuse these lines unless that could change their scores: duplicate
    orders or addresses cause join fan-out, and lines of an order with a null ID or timestamp may
    not be attributed to its customer. In those cases, each runs only the joins it needs.
    """
    incomplete_orders = RowCounter(
        core.orders, F.isnull("order_id") | F.isnull("order_purchase_ts")
    )
    core = core.replacing(core_orders=incomplete_orders.rows)
    counters: list[RowCounter] = []

    def attach_counter(lines_df: DataFrame) -> DataFrame:
        counters.append(RowCounter(lines_df))
        return counters[-1].rows

    materialize_order_lines(core, attach_counter)
    pre_join_count, post_join_count = (counter.total() for counter in counters)
    seller_customer_core = copy(core)
    if post_join_count != pre_join_count or incomplete_orders.total():
        seller_customer_core.sold_lines = None
    return dict.fromkeys(SCORE_TABLES, seller_customer_core) | {"product_scores": core}


def to_common_schema(name: str, scores_df: DataFrame) -> DataFrame:
    """Project a score table's ID, score, tier and category onto the schema shared by all three."""
    card = SCORE_TABLES[name].card
    category = (
        F.col("category_en") if "category_en" in scores_df.columns else F.lit(None)
    )
    return scores_df.select(
        F.lit(name).alias("score_table"),
        F.col(card.key_column).alias("entity_id"),
        F.col(card.score_column).alias("score"),
        F.col(card.tier_column).alias("tier"),
        category.cast("string").alias("category_en"),
    )
