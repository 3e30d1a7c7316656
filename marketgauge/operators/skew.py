"""Detect skewed groups that are too large for one task, so only they incur the cost of splitting."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Groups up to this size fit in any task and are never hot, however small the average partition is.
MIN_HOT_ROWS_SETTING = "spark.marketgauge.minHotRows"
MIN_HOT_ROWS = 100_000

NUM_HASH_BUCKETS = 2**16


def detect_hot_groups(df: DataFrame, key: str) -> Column | None:
    """Return a predicate on ``key`` that matches every hot group, or None if there are none.

    A group is hot if it would fill more than half of an average shuffle partition. Rows are
    counted per hash bucket instead of per key, so each task reads one column and emits at most
    ``NUM_HASH_BUCKETS`` counts. Hash collisions cause a few false positives, so use the predicate
    only to choose an execution strategy; it must never affect the result.
    """
    return detect_hot_groups_by_key(df, [key])[key]


def detect_hot_groups_by_key(
    df: DataFrame, keys: Sequence[str]
) -> dict[str, Column | None]:
    """Return each key's ``detect_hot_groups`` predicate, using one pass that also counts all rows."""
    conf = df.sparkSession.conf
    min_hot_rows = int(conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))
    threshold_divisor = min(
        2 * int(conf.get("spark.sql.shuffle.partitions")), NUM_HASH_BUCKETS // 2
    )
    bucket_exprs = [F.pmod(F.xxhash64(key), F.lit(NUM_HASH_BUCKETS)) for key in keys]
    counts = (
        df.select(F.posexplode(F.array(*bucket_exprs, F.lit(0))))
        .groupBy("pos", "col")
        .count()
    )
    candidates = counts.filter(F.col("count") > min_hot_rows).collect()
    threshold = max((size for _, _, size in candidates), default=0) / threshold_divisor

    predicates = {}
    for index, key in enumerate(keys):
        hot_buckets = sorted(
            bucket
            for pos, bucket, size in candidates
            if pos == index and size > threshold
        )
        log.info("Found %d hot groups of %s", len(hot_buckets), key)
        predicates[key] = bucket_exprs[index].isin(hot_buckets) if hot_buckets else None
    return predicates
