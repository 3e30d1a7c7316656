"""Ranked list operators: top N per group, distributed row numbering and top N unowned items."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgauge.operators.joins import broadcast_if_small, join_lookup
from marketgauge.operators.running_counts import with_running_counts
from marketgauge.sources.scratch import stage


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so a skewed group emits few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_rows = df.withColumn("place", row_number).filter(F.col("place") <= limit)
    return top_rows.withColumn("place", F.col("place").cast("bigint"))


def with_positions(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, a 1-based row number within each group. ``order_by`` must have no ties.

    Range partitions serve as the cells. They are materialized to fix their sampled boundaries.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "cell", F.spark_partition_id()
    )
    counts = stage(partitioned, "ranges").withColumn("weight", F.lit(1))
    running_counts = with_running_counts(counts, group_cols, order_by)
    return running_counts.select(
        *df.columns, (F.col("weight_before") + 1).alias("position")
    )


def select_top_unowned_items(
    requests: DataFrame,
    lists: DataFrame,
    owned: DataFrame,
    list_key: Sequence[str],
    limit: int,
) -> DataFrame:
    """For each request, return the top ``limit`` list items that the owner doesn't already have.

    ``owned`` has two columns holding distinct (owner, item) pairs. ``requests`` contains an owner
    and a ``list_key``, and ``lists`` contains a ``list_key``, an item and its ``position``. Returns
    the columns of both plus a new 1-based ``place``.

    To avoid joining owners to entire lists, this finds the gaps between each owner's owned
    positions and looks up only the first positions in those gaps.
    """
    owner_col, item_col = owned.columns
    lists = stage(lists, "lists")
    owned_positions = join_lookup(
        owned, lists.select(*list_key, item_col, "position"), item_col, "inner"
    )
    excluded = join_lookup(owned_positions, requests, [owner_col, *list_key], "inner")
    free_ranges = stage(
        _find_free_position_ranges(requests, excluded, [owner_col, *list_key], limit),
        "stretches",
    )

    # Most requests need only the top of a list, so the truncated lists can usually be broadcast.
    depths = free_ranges.groupBy(*list_key).agg(F.max("last").alias("depth"))
    truncated = join_lookup(lists, depths, list_key, "inner").filter(
        F.col("position") <= F.col("depth")
    )
    selected = free_ranges.withColumn(
        "position", F.explode(F.sequence("first", "last"))
    ).select(
        *requests.columns,
        "position",
        (F.col("position") - F.col("skipped")).alias("place")
    )
    item_lookup = broadcast_if_small(stage(truncated.drop("depth"), "heads"))
    return join_lookup(selected, item_lookup, [*list_key, "position"], "inner")


def _find_free_position_ranges(
    requests: DataFrame, excluded: DataFrame, key_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return each request's first ``limit`` free positions as ranges from ``first`` to ``last``.

    A range opens at 1 and after each excluded position, and closes at each excluded position.
    Boundaries between consecutive excluded positions cancel out, so even an owner of many items
    needs only the first few. ``skipped`` counts the excluded positions before a range.
    """

    def make_boundary(position: Column, delta: int) -> Column:
        return F.struct(
            position.cast("bigint").alias("first"), F.lit(delta).alias("change")
        )

    position = F.col("position")
    start = F.col("first")
    initial_boundaries = requests.select(
        "*", F.inline(F.array(make_boundary(F.lit(1), 1)))
    )
    excluded_boundaries = F.inline(
        F.array(make_boundary(position, -1), make_boundary(position + 1, 1))
    )
    boundaries = (
        initial_boundaries.unionByName(
            excluded.select(*requests.columns, excluded_boundaries)
        )
        .groupBy(*requests.columns, "first")
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )
    window = Window.partitionBy(*key_cols).orderBy("first")
    preceding_free_count = F.sum("length").over(window) - F.col("length")
    return (
        top_per_group(boundaries, key_cols, ["first"], 2 * limit)
        .withColumn(
            "length", F.coalesce(F.lead("first").over(window) - start, F.lit(limit))
        )
        .filter(F.col("change") > 0)
        .withColumn("skipped", start - 1 - preceding_free_count)
        .withColumn(
            "last", F.least(start + F.col("length") - 1, F.col("skipped") + limit)
        )
        .filter(start <= F.col("last"))
        .select(*requests.columns, "first", "last", "skipped")
    )
