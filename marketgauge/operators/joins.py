"""Join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# This many narrow rows (a few keys and numbers) take about 100 MB as a hash table.
MAX_BROADCAST_ROWS_SETTING = "spark.marketgauge.maxBroadcastRows"
MAX_BROADCAST_ROWS = 1_000_000


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table with few rows per key.

    The join is null-safe: null matches null, as in ``groupBy``.

    The null-safe comparison also enables skew handling. Adaptive query execution splits a skewed
    join only if both sides come directly from a shuffle and no downstream operator relies on the
    join's partitioning. A plain join next to an aggregate on the same key reuses that aggregate's
    shuffle and leaves the hot key in one task; this join always gets its own shuffles. Spark still
    broadcasts a side that it measures to be small.
    """
    join_keys = [on] if isinstance(on, str) else on
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialised DataFrame and add a broadcast hint if it is within the limit.

    This avoids shuffling the larger side of a join. Above the limit, the join shuffles as usual.
    """
    return F.broadcast(df) if df.count() <= broadcast_limit(df.sparkSession) else df


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows that a job may broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS_SETTING, str(MAX_BROADCAST_ROWS)))


def may_have_duplicate_keys(df: DataFrame, key_col: str) -> bool:
    """Check for duplicate keys, shuffling only their hashes. Collisions can give false positives."""
    return (
        df.groupBy(F.xxhash64(key_col)).count().filter(F.col("count") > 1).count() > 0
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
