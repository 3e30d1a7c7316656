"""Compute exact ranks at any scale without sorting all rows in a single task.

A rank rule is an expression over the row counts that locate a value in its group: ``weight_before``
(smaller values, including nulls), ``weight`` (ties), ``null_weight`` and ``group_weight``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.operators.joins import broadcast_limit, join_lookup
from marketgauge.operators.running_counts import numeric_cell_id, with_running_counts
from marketgauge.sources.scratch import stage


def percent_rank() -> Column:
    """Return the percent rank rule. Nulls sort first, and a single-row group gets 0."""
    return F.col("weight_before") / F.greatest(F.col("group_weight") - 1, F.lit(1))


def neutral_percent_rank() -> Column:
    """Return a rule that computes the percent rank among non-null values and gives nulls 0.5."""
    non_null_before = F.col("weight_before") - F.col("null_weight")
    non_null_peers = F.greatest(
        F.col("group_weight") - F.col("null_weight") - 1, F.lit(1)
    )
    return F.when(non_null_before < 0, 0.5).otherwise(non_null_before / non_null_peers)


def mid_rank() -> Column:
    """Return a 1-based rank rule where tied rows get the average of their positions."""
    return F.col("weight_before") + (F.col("weight") + 1) / 2


def with_ranks(
    df: DataFrame,
    values: Mapping[str, Column],
    rule: Column,
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add a rank column for each named numeric expression, applying ``rule`` within each group.

    ``weight`` names an optional frequency weight column. Values are compared in a common type.

    Only distinct values are sorted, in one pass for all columns, so a heavily skewed value costs
    a single row. Ranks of low-cardinality columns are then broadcast. The input rows are shuffled
    at most once, regardless of the number of high-cardinality columns.
    """
    keys = [f"_value_{index}" for index in range(len(values))]
    staged = stage(
        df.withColumn("_row", F.monotonically_increasing_id()), "ranked-rows"
    )
    ranked = staged.withColumns(dict(zip(keys, values.values(), strict=True)))
    key_types = dict(ranked.dtypes)

    partition_cols = [*group_cols, "_column"]
    exploded = ranked.select(
        "*", F.posexplode(F.array(*keys)).alias("_column", "_value")
    )
    counts = (
        exploded.groupBy(*partition_cols, "_value")
        .agg((F.sum(weight) if weight else F.count("*")).alias("weight"))
        .withColumn("cell", numeric_cell_id("_value"))
    )
    running_counts = with_running_counts(counts, partition_cols, ["_value"])
    ranks = stage(
        running_counts.select(*partition_cols, "_value", rule.alias("_rank")), "ranks"
    )
    sizes = ranks.groupBy("_column").count().collect()
    large_indices = sorted(
        index for index, size in sizes if size > broadcast_limit(df.sparkSession)
    )
    pivot_cols = {
        index: list(values)[index] for index in large_indices if len(large_indices) > 1
    }

    for index, (key, name) in enumerate(zip(keys, values, strict=True)):
        if index not in pivot_cols:
            lookup = ranks.filter(F.col("_column") == index).select(
                *group_cols,
                F.col("_value").cast(key_types[key]).alias(key),
                F.col("_rank").alias(name),
            )
            ranked = join_lookup(
                ranked,
                lookup if index in large_indices else F.broadcast(lookup),
                [*group_cols, key],
            )
    if pivot_cols:
        ranked = ranked.join(
            _join_and_pivot_ranks(exploded, ranks, partition_cols, pivot_cols), "_row"
        )
    return ranked.select(*df.columns, *values)


def _join_and_pivot_ranks(
    exploded: DataFrame,
    ranks: DataFrame,
    partition_cols: Sequence[str],
    pivot_cols: Mapping[int, str],
) -> DataFrame:
    """Look up ranks for several columns in one join of narrow rows, then pivot them to columns."""
    is_selected = F.col("_column").isin(list(pivot_cols))
    joined = join_lookup(
        exploded.filter(is_selected),
        ranks.filter(is_selected),
        [*partition_cols, "_value"],
    )
    return joined.groupBy("_row").agg(
        *(
            F.max(F.when(F.col("_column") == index, F.col("_rank"))).alias(name)
            for index, name in pivot_cols.items()
        )
    )
