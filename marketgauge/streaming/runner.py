"""Shared file sources, output layout, state store settings and sinks for streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from marketgauge.operators.joins import broadcast_if_small, join_lookup
from marketgauge.session import overridden
from marketgauge.sources.folders import Folder
from marketgauge.sources.growing_tables import AppendTable, KeyedTable
from marketgauge.sources.schemas import RAW_SCHEMAS
from marketgauge.sources.scratch import Workspace, new_scratch_path
from marketgauge.sources.tables import Table

Step = Callable[[DataFrame], DataFrame]

# Without watermarks, state grows with the number of keys, so store it on disk instead of the heap.
# Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and retention settings for a streaming job.

    With an ``interval`` such as "1 minute", the job polls for new files until stopped. Otherwise it
    processes the available files and returns. Each micro-batch is limited by ``batch_files`` or, if
    that is unset, by ``batch_bytes``; with neither, it includes all new files.
    A ``paused`` job ingests nothing and only returns its table, which another application may be
    updating. ``keep_superseded`` limits how many of its own superseded versions a running job
    retains after compaction.
    """

    interval: str | None = None
    batch_files: int | None = None
    batch_bytes: int | None = None
    paused: bool = False
    keep_superseded: int | None = None


ALL_AT_ONCE = Pace()
IN_BATCHES = Pace(batch_bytes=64 * 2**30)


class StreamJob:
    """A streaming job that stores its table and checkpoint in ``<output_dir>/streams/<name>``.

    When restarted on the same directory, it resumes after the last committed micro-batch. Without
    an ``output_dir``, it starts from scratch in the application's temp directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str | None,
        name: str,
        pace: Pace,
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.folder = (
            f"{output_dir}/streams/{name}"
            if output_dir
            else new_scratch_path(spark, name)
        )
        self.table_path = f"{self.folder}/table"
        self.pace = pace

    def read(self, name: str) -> DataFrame:
        """Read a raw table's Parquet files as a stream, using its declared schema."""
        if Table(self.spark, f"{self.source_dir}/{name}").latest():
            raise ValueError(
                f"{name} is replaced by every load, so it cannot be read as a stream"
            )
        if not (
            self.pace.paused
            or Folder(self.spark, self.source_dir).holds(f"{name}.parquet")
        ):
            raise FileNotFoundError(f"{self.source_dir} holds no {name}.parquet")
        reader = self.spark.readStream.schema(RAW_SCHEMAS[name])
        if self.pace.batch_files:
            reader = reader.option("maxFilesPerTrigger", self.pace.batch_files)
        elif self.pace.batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.pace.batch_bytes)
        # By default, Spark ignores files more than a week older than the newest file.
        reader = reader.option("maxFileAge", "36500d")
        # Use a glob so the path can match either a directory or a single file.
        return reader.parquet(f"{self.source_dir}/{{{name}.parquet}}")

    def append_table(self, schema: StructType, name: str = "table") -> AppendTable:
        """Return an append-only table in the job's directory."""
        keep_superseded = self.pace.keep_superseded
        return AppendTable(
            self.spark, f"{self.folder}/{name}", schema, keep_superseded=keep_superseded
        )

    def append(self, stream_df: DataFrame) -> DataFrame:
        """Append each row exactly once to the job's table, and return the table."""
        table = self.append_table(stream_df.schema)
        self._write_batches(stream_df, table.append)
        return table.read()

    def upsert(self, stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert a streaming aggregation's updated rows per micro-batch, and return the table."""
        table = self._keyed_table(stream_df.schema, key)
        self._write_batches(stream_df, table.upsert)
        return table.read()

    def accumulate(
        self,
        stream_df: DataFrame,
        key: Sequence[str],
        aggregate_fn: Step,
        prepare_fn: Step = lambda df: df,
    ) -> DataFrame:
        """Merge each micro-batch into the running totals for its keys, and return the table.

        ``aggregate_fn`` aggregates by key and must accept both ``prepare_fn``'s output and its own.
        """
        empty_df = self.spark.read.schema(stream_df.schema).parquet()
        table = self._keyed_table(aggregate_fn(prepare_fn(empty_df)).schema, key)

        def upsert_totals(batch_df: DataFrame, label: str) -> None:
            with Workspace(self.spark) as workspace:
                increments = workspace.stage(
                    aggregate_fn(prepare_fn(batch_df)), "gains"
                )
                updated_keys = broadcast_if_small(increments.select(*key))
                previous_totals = join_lookup(
                    table.read(), updated_keys, key, "left_semi"
                )
                table.upsert(
                    aggregate_fn(previous_totals.unionByName(increments)), label
                )

        self.for_each_batch(stream_df, upsert_totals)
        return table.read()

    def for_each_batch(
        self, stream_df: DataFrame, write_fn: Callable[[DataFrame, str], None]
    ) -> None:
        """Stage each micro-batch and pass it to ``write_fn`` with a label that is stable on replay."""

        def stage_and_write(batch_df: DataFrame, label: str) -> bool:
            with Workspace(self.spark) as workspace:
                write_fn(workspace.stage(batch_df, "batch"), label)
            return True

        self._write_batches(stream_df, stage_and_write)

    def _keyed_table(self, schema: StructType, key: Sequence[str]) -> KeyedTable:
        keep_superseded = self.pace.keep_superseded
        return KeyedTable(
            self.spark, self.table_path, schema, key, keep_superseded=keep_superseded
        )

    def _write_batches(
        self, stream_df: DataFrame, write_fn: Callable[[DataFrame, str], bool]
    ) -> None:
        """Run the stream. ``write_fn`` must skip committed labels and return whether it wrote."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not write_fn(batch_df, f"batch-{batch_id}"):
                # A skipped batch must still be evaluated for the state store to advance.
                batch_df.write.format("noop").mode("append").save()

        self._run(
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def _run(self, writer: DataStreamWriter) -> None:
        if self.pace.paused:
            return
        if self.pace.interval:
            writer = writer.trigger(processingTime=self.pace.interval)
        else:
            writer = writer.trigger(availableNow=True)
        # A query copies the session config at startup, so start only one query at a time.
        with _query_start_lock:
            unset_keys = [
                key for key in STATE_SETTINGS if self.spark.conf.get(key, None) is None
            ]
            with overridden(
                self.spark, {key: STATE_SETTINGS[key] for key in unset_keys}
            ):
                query = writer.option(
                    "checkpointLocation", f"{self.folder}/progress"
                ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def deduplicate_stream(
    stream_df: DataFrame, key: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate a stream by ``key`` (default: all columns), however late duplicates arrive.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle. A key is new
    if all its rows carry the current batch timestamp, which Spark preserves on replay.
    """
    key, timestamped_df = key or stream_df.columns, stream_df.withColumn(
        "_time", F.current_timestamp()
    )
    non_key_aggs = (
        F.first(name).alias(name) for name in stream_df.columns if name not in key
    )
    aggregated_df = timestamped_df.groupBy(*key).agg(
        *non_key_aggs, (F.min("_time") == F.max("_time")).alias("_is_new")
    )
    return aggregated_df.filter("_is_new").select(stream_df.columns)
