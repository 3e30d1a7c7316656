"""Scalable running counts per group, used for exact ranks, medians and list positions.

A window over an entire group sorts it in a single task. To avoid that, the sort order is split into
consecutive ranges called cells. One window accumulates the cell totals and another runs within each
cell, so neither needs all of a group's rows in one partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgauge.operators.joins import join_lookup

CELLS_PER_LOG_UNIT = 1024


def numeric_cell_id(value_col: str) -> Column:
    """Bin values into order-preserving, log-scale cells with a width of 0.1% of ``1 + |value|``.

    No sampling is required. For distinct values, both the number of cells (about 2,400 per power
    of ten) and the values per cell are bounded by magnitude and decimal scale, regardless of row
    count: a cell near 1,000 holds 100 prices in cents, and a cell near 1 holds two million rates
    with nine decimal places.
    """
    value = F.col(value_col).cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * CELLS_PER_LOG_UNIT)


def compute_cell_offsets(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate rows with ``cell`` and ``weight`` columns to one row per group and cell.

    Returns the total weight of the cell (``cell_weight``), the preceding cells (``cell_offset``),
    the group (``group_weight``) and the group's null cell (``null_weight``), which sorts first.
    """
    group_window = Window.partitionBy(*group_cols)
    weight = F.col("cell_weight")
    cell_totals = counts.groupBy(*group_cols, "cell").agg(
        F.sum("weight").alias("cell_weight")
    )
    return cell_totals.withColumns(
        {
            "cell_offset": F.sum(weight).over(group_window.orderBy("cell")) - weight,
            "group_weight": F.sum(weight).over(group_window),
            "null_weight": F.sum(F.when(F.isnull("cell"), weight).otherwise(0)).over(
                group_window
            ),
        }
    )


def with_preceding_weight(
    counts: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``weight_before``, the weight of the group's preceding rows. Requires ``cell_offset``.

    ``order_by`` must be consistent with the cell order and have no ties within a group.
    """
    cell_window = Window.partitionBy(*group_cols, "cell").orderBy(*order_by)
    running_sum = F.sum("weight").over(
        cell_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return counts.withColumn(
        "weight_before", F.col("cell_offset") + running_sum - F.col("weight")
    )


def with_running_counts(
    counts: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``compute_cell_offsets`` columns and ``weight_before``, given ``cell`` and ``weight``."""
    with_offsets = join_lookup(
        counts, compute_cell_offsets(counts, group_cols), [*group_cols, "cell"]
    )
    return with_preceding_weight(with_offsets, group_cols, order_by)


def compute_exclusive_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    should_split: Column | bool = True,
) -> DataFrame:
    """Replace each non-null value in ``sum_cols`` with the sum over its group's strictly earlier rows.

    ``df`` must have a ``cell`` column consistent with ``order_col``. Only groups matching
    ``should_split`` are split into cells. Each such cell starts with an extra offset row holding
    the totals of the preceding cells, so the input rows are shuffled only once.
    """
    should_split = F.lit(should_split)
    cell_keys = [*group_cols, "cell"]
    totals = (
        df.filter(should_split)
        .groupBy(*cell_keys)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    group_window = Window.partitionBy(*group_cols).orderBy("cell")
    offsets = totals.withColumns(
        {name: F.sum(name).over(group_window) - F.col(name) for name in sum_cols}
    )
    cell_window = Window.partitionBy(*cell_keys).orderBy(
        F.asc_nulls_first("_given"), order_col
    )
    tie_window = Window.partitionBy(*cell_keys, "_given", order_col)
    return (
        df.withColumns(
            {"cell": F.when(should_split, F.col("cell")), "_given": F.lit(True)}
        )
        .unionByName(offsets, allowMissingColumns=True)
        .withColumns({f"_{name}": F.sum(name).over(cell_window) for name in sum_cols})
        .withColumns(
            {
                name: F.col(f"_{name}") - F.sum(name).over(tie_window)
                for name in sum_cols
            }
        )
        .filter(F.col("_given"))
        .select(*df.drop("cell").columns)
    )
