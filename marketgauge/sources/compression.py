"""Parquet compression defaults that also apply in externally created sessions."""

from pyspark.sql import DataFrame, DataFrameWriter

from marketgauge.functions.ids import ID_COLUMNS

CODEC_SETTING = "spark.sql.parquet.compression.codec"


def compressed_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses Zstandard if ``df`` has ID columns, which Snappy cannot compress.

    A codec set explicitly on the session takes precedence.
    """
    if ID_COLUMNS.isdisjoint(df.columns) or df.sparkSession.conf.get(
        CODEC_SETTING, None
    ):
        return df.write
    return df.write.option("compression", "zstd")
