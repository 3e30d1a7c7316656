"""Scheduled jobs: the full refresh and the score table export."""

import logging
from collections.abc import Callable, Iterable
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.concurrency import run_concurrently
from marketgauge.functions.scorecard import Scorecard
from marketgauge.operators.joins import union_all
from marketgauge.operators.scoring import sort_scores_for_output
from marketgauge.plans import marts, views
from marketgauge.plans.catalog_views import create_views
from marketgauge.plans.core import CORE_TABLES, Core, store_core_table
from marketgauge.plans.score_tables import (
    SCORE_TABLES,
    to_common_schema,
    prepare_for_scoring,
    prepare_shared_order_lines,
)
from marketgauge.plans.scorecards import CUSTOMER_CARD, PRODUCT_CARD, SELLER_CARD
from marketgauge.sources.csv_files import read_csv, replace_csv
from marketgauge.sources.scratch import get_application_folder, new_scratch_path
from marketgauge.sources.tables import output_table
from marketgauge.sources.versions import FULL

log = logging.getLogger(__name__)

SALES_VIEWS = {
    "sales_mart": marts.sales_mart,
    "sales_with_distance": marts.sales_with_distance,
}
VIEWS = {
    "reviews_latest": views.reviews_latest,
    "orders_enriched": views.orders_enriched,
    "payments_by_order": views.payments_by_order,
    **SALES_VIEWS,
}


def full_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
    database: str | None = None,
    buckets: int = 0,
    seller_card: Scorecard = SELLER_CARD,
    product_card: Scorecard = PRODUCT_CARD,
    customer_card: Scorecard = CUSTOMER_CARD,
) -> DataFrame:
    """Write the core tables, publish the five views over them and write the three score tables.

    Each stage starts only after the previous one succeeds, and readers see a table's previous
    version until the new one is fully written. Rerunning after an interruption is always safe; with
    the same ``run_id``, source and options, tables completed by the interrupted run are skipped.
    The item-to-order join is computed once and shared by all three scores.

    The five views are session-scoped. If an existing ``database`` is given, the tables and views
    are registered there once all stages succeed. For ``buckets``, see ``build_core_layer``.

    Returns each dataset's row count and each score table's score sum. The two sales views are
    counted from the materialized join; the other datasets are read back and counted.
    """
    if database and not (output_dir and spark.catalog.databaseExists(database)):
        raise ValueError(
            f"Registering in {database} takes that database and an output folder"
        )
    output_dir = output_dir or new_scratch_path(spark, "refresh")
    get_table = partial(output_table, spark, output_dir)
    cards = dict(
        zip(SCORE_TABLES, (seller_card, product_card, customer_card), strict=True)
    )
    options_hash = sha256(repr((source_dir, buckets, cards)).encode()).hexdigest()[:12]
    label = f"{FULL}-{run_id}-{options_hash}" if run_id else FULL

    def run_stage(
        names: Iterable[str], write_table: Callable[[str], DataFrame]
    ) -> dict[str, DataFrame]:
        def write_if_needed(name: str) -> DataFrame:
            latest_version = get_table(name).latest()
            if run_id and latest_version and latest_version.label == label:
                log.info("Run %s has already stored %s", run_id, name)
                return get_table(name).read()
            return write_table(name)

        return run_concurrently(spark, write_if_needed, names)

    def write_core(name: str) -> DataFrame:
        return store_core_table(spark, source_dir, output_dir, name, label, buckets)

    def write_scores(name: str) -> DataFrame:
        scores_df = SCORE_TABLES[name].compute(core, cards[name])
        return get_table(name).replace(
            sort_scores_for_output(scores_df, cards[name]), label
        )

    datasets = run_stage(CORE_TABLES, write_core)
    datasets |= run_concurrently(
        spark, lambda name: VIEWS[name](spark, output_dir), VIEWS
    )
    core = prepare_for_scoring(Core(spark, output_dir))
    lines_df = core.sold_lines.filter(F.isnotnull("purchase_date"))
    datasets |= run_stage(SCORE_TABLES, write_scores)
    if database:
        for name in [*CORE_TABLES, *SCORE_TABLES]:
            get_table(name).register(database, name)
        create_views(spark, database)
    return union_all(
        (
            compute_control_totals(name, lines_df, "units")
            if name in SALES_VIEWS
            else compute_control_totals(name, df)
        )
        for name, df in datasets.items()
    )


def export_score_tables(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the three score tables as CSV with all columns, for dashboards and sharing.

    Tables missing from ``source_dir`` are computed first. Each export overwrites the directory
    ``<output_dir>/csv/<table>``. Returns every exported ID, score, tier and category as read back
    from the files.
    """
    core = Core(spark, source_dir)
    output_dir = output_dir or get_application_folder(spark)
    if output_table(spark, source_dir, "product_scores").latest():
        core_by_table = dict.fromkeys(SCORE_TABLES, core)
    else:
        core_by_table = prepare_shared_order_lines(core)

    def export_table(name: str) -> DataFrame:
        card, compute, _ = SCORE_TABLES[name]
        scores_df = sort_scores_for_output(
            core.stored_or(name, lambda: compute(core_by_table[name], card)), card
        )
        path = replace_csv(scores_df, output_dir, name)
        return to_common_schema(name, read_csv(spark, path, scores_df.schema))

    return union_all(run_concurrently(spark, export_table, SCORE_TABLES).values())


def compute_control_totals(
    name: str, df: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Return a dataset's row count (weighted by ``weight_col`` if given) and score sum."""
    score = (
        F.col(SCORE_TABLES[name].card.score_column)
        if name in SCORE_TABLES
        else F.lit(None)
    )
    return df.agg(
        F.lit(name).alias("dataset_name"),
        (F.coalesce(F.sum(weight_col), F.lit(0)) if weight_col else F.count("*")).alias(
            "row_count"
        ),
        F.sum(score.cast("double")).alias("score_sum"),
    )
