"""Batch reader for the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from marketgauge.sources.schemas import RAW_SCHEMAS
from marketgauge.sources.tables import Table


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema.

    Uses the latest version that the CSV load wrote to ``source_dir``, falling back to the file or
    directory ``<source_dir>/<name>.parquet``.
    """
    latest_version = Table(spark, f"{source_dir}/{name}").latest()
    path = latest_version.path if latest_version else f"{source_dir}/{name}.parquet"
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)
