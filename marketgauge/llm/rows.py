"""Shared DataFrame helpers for the operators: row keys, row numbering and bounded sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgauge.operators.joins import broadcast_if_small
from marketgauge.operators.skew import detect_hot_groups
from marketgauge.sources.scratch import stage


def row_key(docs: DataFrame) -> Column:
    """Build a compact key that distinguishes documents even if their ids are null or duplicated."""
    return F.struct(
        docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash")
    )


def filter_by_row_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents by a ``semi`` or ``anti`` join to a staged table's ``row_key`` column."""
    keys = broadcast_if_small(keys.select("row_key"))
    return docs.join(keys, row_key(docs) == keys["row_key"], how)


def columns_to_ddl(df: DataFrame, *names: str) -> str:
    """Return the DDL for the named columns, to declare pass-through columns in an output schema."""
    return ", ".join(
        f"{name} {df.schema[name].dataType.simpleString()}" for name in names
    )


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in (0, 1]."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 11) + 1) / float(2**53)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Stage a sample of at most ``max_rows`` distinct rows, independent of order or partitioning."""
    sample_key = uniform(*df.columns)
    # Prefilter so that the task selecting the lowest keys receives only about 2 * max_rows rows.
    candidates = df.filter(sample_key <= 2 * max_rows / max(df.count(), 1)).distinct()
    return stage(candidates.orderBy(sample_key).limit(max_rows), "sample")


def number_rows_by_group(
    df: DataFrame, group_col: str, order_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Assign consecutive zero-based row numbers within each non-null group.

    Returns each ``row`` as a struct with its ``number``, and each ``group`` with its ``count``.

    To avoid processing a whole group in one task, rows are bucketed by a hash of ``order_cols``,
    and each bucket is offset by the row count of the preceding buckets. If the first order column
    is skewed, rows with hot keys are bucketed by their position in the staged table instead.
    """
    staged = stage(df.select(F.struct("*").alias("row")), "to-number")
    sort_keys = [F.col("row")[name] for name in order_cols]
    bucket_hash = F.xxhash64(*sort_keys)
    if (is_hot_key := detect_hot_groups(staged, f"row.{order_cols[0]}")) is not None:
        position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        bucket_hash = F.when(is_hot_key, position_hash).otherwise(bucket_hash)
    # Using sqrt(n) buckets bounds both buckets per group and rows per bucket at about sqrt(n).
    bucket = F.pmod(bucket_hash, F.lit(math.isqrt(staged.count()) + 1))
    bucketed = staged.select(
        "row", F.col("row")[group_col].alias("group"), bucket.alias("lane")
    )
    running_count = F.sum("count").over(Window.partitionBy("group").orderBy("lane"))
    bucket_offsets = (
        bucketed.groupBy("group", "lane")
        .count()
        .withColumn("first", running_count - F.col("count"))
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("group", "lane").orderBy(*sort_keys)) - 1
    )
    row_number = (F.col("first") + index_in_bucket).alias("number")
    numbered = bucketed.join(bucket_offsets, ["group", "lane"]).select(
        "row", row_number
    )
    return numbered, bucketed.groupBy("group").count()
