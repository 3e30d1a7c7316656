"""Parquet tables bucketed by order ID, so that per-order operations avoid a shuffle.

Spark only tracks bucketing in its catalog, so each directory is temporarily registered as an
external table while it is written or opened. Dropping that table leaves the files in place.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marketgauge.sources.compression import compressed_parquet_writer
from marketgauge.sources.folders import Folder

BUCKET_KEY = "order_id"

# Target rows per bucket, small enough for one task to join and aggregate in memory.
BUCKET_ROWS = 500_000

MAX_FILES_PER_TASK = 200


def compute_bucket_count(spark: SparkSession, row_count: int) -> int:
    """Return a bucket count large enough to use every core and keep each bucket small."""
    return max(spark.sparkContext.defaultParallelism, row_count // BUCKET_ROWS + 1)


def write_bucketed(rows: DataFrame, buckets: int, path: str) -> None:
    """Write bucketed, sorted Parquet files to a new directory.

    Each task buckets its own rows. They are repartitioned only to avoid writing too many files.
    """
    spark = rows.sparkSession
    if buckets > MAX_FILES_PER_TASK:
        rows = rows.repartition(buckets, BUCKET_KEY)
    writer = compressed_parquet_writer(rows).bucketBy(buckets, BUCKET_KEY)
    with _temporary_table_name(spark) as table_name:
        writer.sortBy(BUCKET_KEY).saveAsTable(
            table_name, "parquet", path=Folder(spark, path).uri
        )


def read_bucketed(spark: SparkSession, buckets: int, path: str) -> DataFrame:
    """Read a directory written by ``write_bucketed`` with the same bucket count."""
    with _temporary_table_name(spark) as table_name:
        register_bucketed_table(spark, table_name, buckets, path)
        return spark.table(table_name)


def register_bucketed_table(
    spark: SparkSession, table_name: str, buckets: int, path: str
) -> None:
    """Register a bucketed directory as an external table, unless the table already exists."""
    schema_ddl = spark.read.parquet(path).schema.toDDL()
    bucket_spec = (
        f"CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) INTO {buckets} BUCKETS"
    )
    ddl = f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) USING parquet {bucket_spec}"
    spark.sql(ddl + " LOCATION {uri}", uri=Folder(spark, path).uri)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"marketgauge_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
