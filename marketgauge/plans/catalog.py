"""Publish the core tables, views and scores as persistent objects in a Spark catalog database."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marketgauge.concurrency import run_concurrently
from marketgauge.incremental.orders import merge_orders
from marketgauge.operators.joins import union_all
from marketgauge.operators.row_counter import RowCounter
from marketgauge.operators.scoring import sort_scores_for_output
from marketgauge.operators.skew import detect_hot_groups
from marketgauge.plans.catalog_views import VIEW_NAMES, create_views
from marketgauge.plans.core import CORE_TABLES, Core
from marketgauge.plans.refresh import compute_control_totals
from marketgauge.plans.score_tables import SCORE_TABLES, prepare_for_scoring
from marketgauge.sources.buckets import BUCKET_KEY, compute_bucket_count
from marketgauge.sources.tables import output_table, quoted

# These tables are bucketed by order ID so that views and scoring avoid a shuffle on that key.
ORDER_DETAIL_TABLES = ("core_order_items", "core_payments", "core_reviews")


class CatalogPublisher:
    """Publish tables to a catalog database, creating the database if it doesn't exist.

    Writes are atomic per table: readers see the previous version until the write commits.
    """

    def __init__(
        self, spark: SparkSession, database: str, folder: str | None = None
    ) -> None:
        self.spark = spark
        self.database = database
        create_sql = f"CREATE DATABASE IF NOT EXISTS {quoted(database)}"
        if folder:
            spark.sql(create_sql + " LOCATION {folder}", folder=folder)
        else:
            spark.sql(create_sql)
        self.folder = folder or spark.catalog.getDatabase(quoted(database)).locationUri

    def publish(self, source: Core) -> None:
        """Overwrite and register all tables, and create the views."""
        self._load(source, CORE_TABLES)
        create_views(self.spark, self.database)
        self.rescore()

    def reload(self, source: Core) -> None:
        """Upsert orders and overwrite the other core tables. Views reflect this; scores do not."""
        other_tables = [name for name in CORE_TABLES if name != "core_orders"]
        merge_orders(source.orders, self.folder)
        self._load(source, other_tables)

    def rescore(self) -> None:
        """Recompute and overwrite the three score tables from the published core tables."""
        core = prepare_for_scoring(Core(self.spark, self.folder))

        def write_scores(name: str) -> None:
            card, compute_scores, _ = SCORE_TABLES[name]
            self._replace(
                name, sort_scores_for_output(compute_scores(core, card), card)
            )

        run_concurrently(self.spark, write_scores, SCORE_TABLES)

    def _load(self, source: Core, table_names: Iterable[str]) -> None:
        counters = {
            name: RowCounter(source.table(name)) for name in ORDER_DETAIL_TABLES
        }
        hot_groups = run_concurrently(
            self.spark,
            lambda name: detect_hot_groups(counters[name].rows, BUCKET_KEY),
            counters,
        )
        row_counts = {name: counter.total() for name, counter in counters.items()}
        buckets = compute_bucket_count(self.spark, row_counts["core_order_items"])

        def write_table(name: str) -> None:
            # Don't bucket skewed tables: a hot order's bucket would be a straggler in every read.
            should_bucket = (
                name in ORDER_DETAIL_TABLES
                and row_counts[name] > 0
                and hot_groups[name] is None
            )
            self._replace(name, source.table(name), buckets if should_bucket else 0)

        run_concurrently(self.spark, write_table, table_names)

    def _replace(self, name: str, df: DataFrame, buckets: int = 0) -> None:
        table = output_table(self.spark, self.folder, name)
        if buckets:
            table.commit_buckets(df, buckets)
        else:
            table.replace(df)
        table.register(self.database, name)


def publish_catalog(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    database: str = "marketgauge",
    step: str = "publish",
) -> DataFrame:
    """Publish the tables and views to the catalog, making every write visible to other sessions.

    ``step`` is 'publish' for a full refresh. Later runs can use 'reload' for only the core tables
    or 'rescore' for only the score tables. Tables are written to ``output_dir``, which defaults to
    the database location. Returns each dataset's row count and score sum, read from the catalog.
    """
    if step not in ("publish", "reload", "rescore"):
        raise ValueError(
            f"The step must be 'publish', 'reload' or 'rescore', got {step!r}"
        )
    publisher = CatalogPublisher(spark, database, output_dir)
    if step == "publish":
        publisher.publish(Core(spark, source_dir))
    elif step == "reload":
        publisher.reload(Core(spark, source_dir))
    else:
        publisher.rescore()
    return compute_published_totals(spark, database)


def compute_published_totals(spark: SparkSession, database: str) -> DataFrame:
    """Compute control totals for all sixteen datasets, which any session can read by catalog name."""
    catalog_names = {name: name for name in [*CORE_TABLES, *SCORE_TABLES]} | VIEW_NAMES

    def compute_totals(dataset: str) -> DataFrame:
        return compute_control_totals(
            dataset, spark.table(f"{quoted(database)}.{catalog_names[dataset]}")
        )

    return union_all(run_concurrently(spark, compute_totals, catalog_names).values())
