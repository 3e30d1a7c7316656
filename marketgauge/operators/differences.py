"""Detect changes between two versions of a table without a row-level join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_changed_groups(
    stored: DataFrame, current: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the groups whose rows differ between the two versions, counting duplicates.

    Row hashes are added for one side and subtracted for the other, so unchanged groups cancel out
    and only partial aggregates are shuffled.
    """
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = F.xxhash64(*current.columns, *map(F.isnull, current.columns))
    signed = stored.withColumn("sign", F.lit(-1)).unionByName(
        current.withColumn("sign", F.lit(1))
    )
    deltas = signed.groupBy(*group_cols).agg(
        F.sum("sign").alias("rows"),
        F.sum(row_hash.cast("decimal(19,0)") * F.col("sign")).alias("hashes"),
    )
    return deltas.filter((F.col("rows") != 0) | (F.col("hashes") != 0)).select(
        *group_cols
    )
