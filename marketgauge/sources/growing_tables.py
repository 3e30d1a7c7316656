"""Versioned Parquet tables that support partial updates from streaming and incremental jobs."""

from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketgauge.functions.ids import pack_ids, unpack_ids
from marketgauge.sources.compression import compressed_parquet_writer
from marketgauge.sources.folders import Folder
from marketgauge.sources.tables import KEY_FILE, Table
from marketgauge.sources.versions import CHANGE, FULL, PARTITIONS

MAX_CHANGES = 50


class _IncrementalTable(Table):
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        max_changes: int = MAX_CHANGES,
        keep_superseded: int | None = None,
    ) -> None:
        super().__init__(spark, path, keep_superseded)
        self.schema = schema
        self.max_changes = max(max_changes, 2)

    def read(self) -> DataFrame:
        """Return the current snapshot, which is empty before the first commit."""
        return (
            super().read()
            if self.latest()
            else self._scan([], self.schema).drop("version")
        )

    def ends_with(self, label: str) -> bool:
        """Return whether the latest commit has this label. A stream can only replay that commit."""
        latest = self.latest()
        return latest is not None and latest.label in (
            f"{CHANGE}-{label}",
            f"{FULL}-{label}",
        )

    def _add_once(self, df: DataFrame, label: str) -> bool:
        if self.ends_with(label):
            return False
        self.commit(df.select(*self.schema.names).write.parquet, f"{CHANGE}-{label}")
        return True


class AppendTable(_IncrementalTable):
    """An append-only table with tiered compaction.

    Every ``max_changes`` versions at one level are compacted into a single version at the next,
    so read and write amplification grow only logarithmically.
    """

    def append(self, df: DataFrame, label: str) -> bool:
        """Append ``df`` unless the latest commit has this label. Return True if written."""
        committed = self._add_once(df, label)
        while (
            len(versions := self.live_versions()[: self.max_changes])
            == self.max_changes
        ):
            if (
                versions[0].number - versions[0].first
                < versions[-1].number - versions[-1].first
            ):
                break
            merged = self._scan(
                [version.path for version in versions], self.schema
            ).drop("version")
            self.commit(
                merged.write.parquet, f"{CHANGE}-{label}.from-{versions[-1].first}"
            )
        return committed


class KeyedTable(_IncrementalTable):
    """A merge-on-read table with one row per key. Upserts write only the changed rows.

    After ``max_changes`` upserts, the table is compacted into a full snapshot to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        **options: int,
    ) -> None:
        super().__init__(spark, path, schema, **options)
        self.key = list(key)

    def upsert(self, df: DataFrame, label: str | None = None) -> bool:
        """Upsert ``df`` unless the latest commit has this label. Return True if written.

        Keys must be unique within ``df``.
        """
        label = label or uuid4().hex
        if self.folder.read_json(KEY_FILE) != self.key:
            self.folder.write_json(KEY_FILE, self.key)
        committed = self._add_once(df, label)
        if len(self.live_versions()) > self.max_changes:
            self.commit(self.read().write.parquet, f"{FULL}-{label}")
        return committed


class PartitionedTable(_IncrementalTable):
    """A table partitioned by integer columns, with dynamic partition overwrite."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> None:
        super().__init__(spark, path, schema)
        self.partition_by = partition_by

    def replace_partitions(
        self, df: DataFrame, also: Iterable[Sequence[int]] = ()
    ) -> None:
        """Atomically overwrite the partitions present in ``df`` and those listed in ``also``.

        A listed partition with no rows in ``df`` becomes empty.
        """

        def write_partitions(path: str) -> None:
            # Rebalance to write few files per partition while still splitting large partitions.
            rebalanced = unpack_ids(pack_ids(df).hint("rebalance", *self.partition_by))
            compressed_parquet_writer(rebalanced).partitionBy(
                *self.partition_by
            ).parquet(path)
            for values in also:
                partition_spec = zip(self.partition_by, values, strict=True)
                Folder(self.spark, path).add_folder(
                    "/".join(f"{k}={v}" for k, v in partition_spec)
                )

        self.commit(write_partitions, PARTITIONS)

    def read(self) -> DataFrame:
        """Read the latest version of every partition."""
        latest_paths = {
            partition: path + partition
            for path in reversed(self.live_paths())
            for partition in self._partitions(path)
        }
        return self._scan(list(latest_paths.values()), self.schema).select(
            *self.schema.names
        )

    def _partitions(self, path: str) -> list[str]:
        partition_paths = [""]
        for column in self.partition_by:
            partition_paths = [
                f"{parent}/{name}"
                for parent in partition_paths
                for name in Folder(self.spark, path + parent).names()
                if name.startswith(f"{column}=")
            ]
        return partition_paths
