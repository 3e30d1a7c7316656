"""Incrementally refresh the monthly partitions of a stored sales mart."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.ids import unpack_ids
from marketgauge.operators.differences import find_changed_groups
from marketgauge.operators.key_filter import KeyFilter
from marketgauge.plans.core import Core
from marketgauge.plans.marts import MART_COLUMNS, build_sales
from marketgauge.sources.growing_tables import PartitionedTable

MONTH_COLUMNS = ["purchase_year", "purchase_month"]


def sales_mart_month_refresh(
    spark: SparkSession, source_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite the sales mart's monthly partitions affected by new orders or late reviews."""
    return refresh_sales_months(Core(spark, source_dir), output_dir)


def refresh_sales_months(core: Core, output_dir: str) -> DataFrame:
    """Refresh the ``sales_by_month`` table, overwriting only the changed monthly partitions.

    The tables have no change log, so one pass over the mart detects the changed months, and only
    those are rebuilt. They are replaced in one commit, so an interrupted refresh is safe to retry.
    Returns each stored month's control totals and a ``rewritten`` flag for this run.
    """
    current = _build_sales_mart(core)
    path = f"{output_dir}/sales_by_month"
    table = PartitionedTable(current.sparkSession, path, current.schema, MONTH_COLUMNS)
    if table.latest():
        months = find_changed_months(table.read(), current)
        is_changed = F.make_date(*MONTH_COLUMNS, F.lit(1)).isin(
            [date(*month, 1) for month in months]
        )
        if months:
            table.replace_partitions(build_sales_for_months(core, months), also=months)
    else:
        is_changed = F.lit(True)
        table.replace_partitions(current)

    by_month = table.read().groupBy(*MONTH_COLUMNS)
    totals = by_month.agg(
        F.count("*").alias("units"),
        F.count("review_score").alias("reviewed_units"),
        F.sum("price").alias("revenue"),
        F.sum("review_score").alias("review_sum"),
    )
    return totals.withColumn("rewritten", is_changed)


def build_sales_for_months(core: Core, months: Sequence[tuple[int, int]]) -> DataFrame:
    """Build the sales mart for the given (year, month) pairs, using only those months' orders."""
    purchase_ts = F.col("order_purchase_ts")
    in_months = F.lit(False)
    for year, month in months:
        start = F.lit(date(year, month, 1))
        start_ts, end_ts = (
            day.cast("timestamp_ntz") for day in (start, F.add_months(start, 1))
        )
        in_months |= (purchase_ts >= start_ts) & (purchase_ts < end_ts)
    orders = core.orders.filter(in_months)
    order_filter = KeyFilter(orders.select("order_id"))
    # The join to orders removes the few false positives from other months.
    detail_tables = {
        name: order_filter.candidates(core.table(name))
        for name in ("core_order_items", "core_payments", "core_reviews")
    }
    return _build_sales_mart(core.replacing(core_orders=orders, **detail_tables))


def find_changed_months(stored: DataFrame, current: DataFrame) -> list[tuple[int, int]]:
    """Return the (year, month) pairs whose rows differ between the inputs, counting duplicates."""
    return [
        tuple(month)
        for month in find_changed_groups(stored, current, MONTH_COLUMNS).collect()
    ]


def _build_sales_mart(core: Core) -> DataFrame:
    """Build the full mart with packed join keys, broadcasting the products table if it is small."""
    packed_core = core.replacing(
        core_products=core.lookup_table("core_products")
    ).with_packed_ids()
    return unpack_ids(build_sales(packed_core, *MART_COLUMNS))
