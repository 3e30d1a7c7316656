"""Exact medians for groups of any size.

The lower median is the middle value, or the smaller of the two middle values. Nulls are ignored,
and an all-null group has a null median. Spark's built-in exact percentile is avoided because it
holds a group's distinct values in one task's memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgauge.operators.joins import join_lookup
from marketgauge.operators.running_counts import (
    compute_cell_offsets,
    numeric_cell_id,
    with_preceding_weight,
)
from marketgauge.sources.scratch import stage


def with_lower_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    *,
    hot: Column | None,
    weight: str | None = None,
) -> DataFrame:
    """Add each group's lower median as ``output_col``, with optional frequency column ``weight``.

    Non-skewed groups need one shuffle, which a downstream aggregate on the same keys can reuse.
    Rows matching ``hot``, the predicate from ``detect_hot_groups``, are not repartitioned by group
    and are scanned several times, so ``df`` should be materialised when ``hot`` is given.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    if hot is None:
        return _with_median_by_sorting(
            df, group_cols, value_col, output_col, row_weight
        )
    hot_df = df.filter(hot)
    medians = stage(
        _compute_median_by_cells(hot_df, group_cols, value_col, output_col, row_weight),
        "medians",
    )
    regular_df = _with_median_by_sorting(
        df.filter(~hot), group_cols, value_col, output_col, row_weight
    )
    return regular_df.unionByName(join_lookup(hot_df, medians, group_cols))


def _with_median_by_sorting(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    weight: Column,
) -> DataFrame:
    """Add the smallest value whose cumulative weight reaches half of its group's total weight."""
    ordered_window = Window.partitionBy(*group_cols).orderBy(value_col)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_null_weight = F.sum(F.when(F.isnotnull(value_col), weight))
    running_weight = non_null_weight.over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    upper_half = df.withColumn(
        output_col,
        F.when(
            2 * running_weight >= non_null_weight.over(full_window), F.col(value_col)
        ),
    )
    return upper_half.withColumn(output_col, F.min(output_col).over(full_window))


def _compute_median_by_cells(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    weight: Column,
) -> DataFrame:
    """Return one median per group, locating its cell from cell totals and sorting only that cell."""
    counts = df.select(
        *group_cols,
        value_col,
        weight.alias("weight"),
        numeric_cell_id(value_col).alias("cell"),
    )
    # Nulls sort first, so the median rank of an all-null group points to its last null.
    non_null_weight = F.col("group_weight") - F.col("null_weight")
    median_rank = F.col("null_weight") + F.shiftright(non_null_weight + 1, 1)

    def filter_to_median(
        rank_ranges: DataFrame, offset_col: str, weight_col: str
    ) -> DataFrame:
        return rank_ranges.filter(
            (median_rank - F.col(offset_col)).between(1, F.col(weight_col))
        )

    median_cells = filter_to_median(
        compute_cell_offsets(counts, group_cols), "cell_offset", "cell_weight"
    )
    candidates = (
        join_lookup(
            counts, stage(median_cells, "middle-cells"), [*group_cols, "cell"], "inner"
        )
        .groupBy(*median_cells.columns, value_col)
        .agg(F.sum("weight").alias("weight"))
    )
    medians = filter_to_median(
        with_preceding_weight(candidates, group_cols, [value_col]),
        "weight_before",
        "weight",
    )
    return medians.select(*group_cols, F.col(value_col).alias(output_col))
