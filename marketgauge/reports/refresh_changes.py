"""Store rating versions and report tier changes between the last two refreshes."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.concurrency import run_concurrently
from marketgauge.functions.ids import unpack_ids
from marketgauge.operators.joins import union_all
from marketgauge.plans.core import Core
from marketgauge.plans.score_tables import (
    SCORE_TABLES,
    to_common_schema,
    prepare_for_scoring,
)
from marketgauge.plans.scorecards import UNSCORED
from marketgauge.sources.tables import Table, output_table


def store_ratings(spark: SparkSession, core: Core, output_dir: str) -> None:
    """Store a new version of the three score tables' ratings, for ``tier_changes`` to compare.

    All three reuse a single join of items to orders.
    """
    scoring_core = prepare_for_scoring(core)
    if (
        scoring_core.sold_lines.agg(F.sum("units")).first()[0] or 0
    ) != core.items.count():
        # A duplicate order or address caused join fan-out, so each score joins only what it needs.
        scoring_core.sold_lines = None

    def write_ratings(name: str) -> None:
        ratings = unpack_ids(SCORE_TABLES[name].ratings(scoring_core))
        output_table(spark, output_dir, name).replace(ratings)

    run_concurrently(spark, write_ratings, SCORE_TABLES)


def tier_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sellers, products and customers whose tier changed between the last two refreshes.

    ``source_dir`` is the refresh output directory, which must still contain both versions. An
    entity missing from either version is treated as 'UNSCORED' in that version.
    """
    return union_all(
        _compare_rating_versions(Table(spark, f"{source_dir}/{name}"), name)
        for name in SCORE_TABLES
    )


def _compare_rating_versions(table: Table, name: str) -> DataFrame:
    paths = [version.path for version in islice(table.versions(), 2)]
    if len(paths) < 2:
        raise FileNotFoundError(f"{table.path} holds no two versions to compare")
    current, previous = (
        to_common_schema(name, table.spark.read.parquet(path)).drop("category_en")
        for path in paths
    )
    return (
        previous.withColumnsRenamed(
            {"score": "previous_score", "tier": "previous_tier"}
        )
        .join(current, ["score_table", "entity_id"], "full")
        .fillna(UNSCORED, ["previous_tier", "tier"])
        .filter(F.col("tier") != F.col("previous_tier"))
    )
