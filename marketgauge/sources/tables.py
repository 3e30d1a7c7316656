"""Versioned Parquet tables and their persistent views in the Spark catalog."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketgauge.operators.joins import broadcast_if_small, join_lookup
from marketgauge.sources.buckets import (
    register_bucketed_table,
    read_bucketed,
    write_bucketed,
)
from marketgauge.sources.compression import compressed_parquet_writer
from marketgauge.sources.folders import Folder
from marketgauge.sources.scratch import get_application_folder
from marketgauge.sources.versions import FULL, PARTITIONS, Version, VersionedFolder

log = logging.getLogger(__name__)

# Metadata files stored next to the versions: the table's upsert key and its catalog view names.
KEY_FILE = "_KEY"
NAMES_FILE = "_NAMES"


class Table(VersionedFolder):
    """A table made up of its latest full snapshot and any subsequent appends or upserts."""

    def replace(
        self, rows: DataFrame, label: str = FULL, buckets: int = 0
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame over the written files."""
        # An empty bucketed write would produce no file to infer the schema from.
        if buckets and not rows.isEmpty():
            path = self.commit_buckets(rows, buckets, label)
        else:
            path = self.commit(compressed_parquet_writer(rows).parquet, label)
        return self.spark.read.schema(rows.schema).parquet(path)

    def read(self) -> DataFrame:
        """Read the current table. Only upserted rows are shuffled, never the base snapshot."""
        active_versions = self._present()
        if active_versions[0].buckets:
            return read_bucketed(
                self.spark, active_versions[0].buckets, active_versions[0].path
            )
        base_df = self.spark.read.parquet(active_versions[-1].path)
        if len(active_versions) == 1:
            return base_df
        changes_df = self._scan(
            [version.path for version in active_versions[:-1]], base_df.schema
        )
        key = self.folder.read_json(KEY_FILE)
        if key is None:
            return base_df.union(changes_df.drop("version"))
        latest_df = changes_df.groupBy(*key).agg(
            F.max_by(F.struct(base_df.columns), "version").alias("row")
        )
        unchanged_df = join_lookup(
            base_df, broadcast_if_small(changes_df.select(key)), key, "left_anti"
        )
        return unchanged_df.union(latest_df.select("row.*"))

    def commit(self, write_fn: Callable[[str], None], label: str = FULL) -> str:
        """Commit a new version and refresh the table's catalog views."""
        path = super().commit(write_fn, label)
        self.refresh_names()
        return path

    def commit_buckets(self, rows: DataFrame, buckets: int, label: str = FULL) -> str:
        """Commit a new version bucketed by order. ``rows`` must not be empty."""
        return self.commit(
            partial(write_bucketed, rows, buckets), f"{label}.{buckets}-buckets"
        )

    def register(self, database: str, name: str) -> None:
        """Register the table as a catalog view that is refreshed on every subsequent write."""
        self._point_view(database, name)
        view_names = self.folder.read_json(NAMES_FILE) or []
        if [database, name] not in view_names:
            self.folder.write_json(NAMES_FILE, [*view_names, [database, name]])

    def refresh_names(self) -> None:
        """Update the registered catalog views to read the table's active versions."""
        for database, name in self.folder.read_json(NAMES_FILE) or []:
            if self.spark.catalog.databaseExists(quoted(database)):
                self._point_view(database, name)
            else:
                log.warning(
                    "This catalog has no %s, so its %s stays as it was", database, name
                )

    def _present(self) -> list[Version]:
        active_versions = self.live_versions()
        if not active_versions:
            raise FileNotFoundError(f"No table has been stored in {self.path}")
        if any(version.label == PARTITIONS for version in active_versions):
            raise ValueError(
                f"{self.path} is written by partition; read it as a PartitionedTable"
            )
        return active_versions

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given paths, including the ``version`` partition column."""
        reader = self.spark.read.schema(
            StructType(list(schema)).add("version", "string")
        )
        return (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet()
        )

    def _point_view(self, database: str, name: str) -> None:
        """Create or replace a view with the SQL equivalent of ``read``."""
        active_versions = self._present()
        if active_versions[0].buckets:
            self._point_view_at_buckets(quoted(database), name, active_versions[0])
            return
        uris = [
            Folder(self.spark, version.path).uri
            for version in reversed(active_versions)
        ]
        base_source, *change_sources = (f"parquet.{quoted(uri)}" for uri in uris)
        key = [quoted(column) for column in self.folder.read_json(KEY_FILE) or []]
        if key and change_sources:
            change_queries = (
                f"SELECT struct(*) AS row, {n} AS n FROM {source}"
                for n, source in enumerate(change_sources)
            )
            # Select key columns from the grouping key so key-only queries skip the full-row max_by.
            latest_exprs = (
                f"row.{column}" if column in key else f"max_by(row, n).{column}"
                for column in map(
                    quoted, self.spark.read.parquet(active_versions[-1].path).columns
                )
            )
            view_sql = f"""
                WITH later AS ({" UNION ALL ".join(change_queries)})
                SELECT oldest.* FROM {base_source} AS oldest
                ANTI JOIN later ON {" AND ".join(f"oldest.{k} <=> later.row.{k}" for k in key)}
                UNION ALL
                SELECT {", ".join(latest_exprs)} FROM later
                GROUP BY {", ".join(f"row.{k}" for k in key)}"""
        else:
            view_sql = " UNION ALL ".join(
                f"SELECT * FROM {source}" for source in [base_source, *change_sources]
            )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(name)} AS {view_sql}"
        )

    def _point_view_at_buckets(self, db: str, name: str, latest: Version) -> None:
        """Define the view over an external table, since reading by path loses bucket metadata."""

        def get_table_name(version: Version) -> str:
            return f"{name}_files_{version.number}_{version.name.split('-')[1]}"

        external_table = f"{db}.{quoted(get_table_name(latest))}"
        register_bucketed_table(self.spark, external_table, latest.buckets, latest.path)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {db}.{quoted(name)} AS SELECT * FROM {external_table}"
        )
        catalog_tables = {
            row.tableName for row in self.spark.sql(f"SHOW TABLES IN {db}").collect()
        }
        for stale_table in catalog_tables.intersection(
            map(get_table_name, self.versions())
        ) - {get_table_name(latest)}:
            self.spark.sql(f"DROP TABLE {db}.{quoted(stale_table)}")


def output_table(spark: SparkSession, output_dir: str | None, name: str) -> Table:
    """Return table ``name`` in ``output_dir``, defaulting to the application's temp directory."""
    return Table(spark, f"{output_dir or get_application_folder(spark)}/{name}")


def quoted(identifier: str) -> str:
    """Quote a SQL identifier, escaping any embedded backticks."""
    return "`" + identifier.replace("`", "``") + "`"
