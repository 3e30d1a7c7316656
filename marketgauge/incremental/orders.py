"""Upsert order exports into a stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.operators.differences import find_changed_groups
from marketgauge.operators.joins import join_lookup, may_have_duplicate_keys
from marketgauge.plans.core import build_core_table, open_orders_table
from marketgauge.sources.scratch import stage


def core_orders_upsert(
    spark: SparkSession, source_dir: str, output_dir: str
) -> DataFrame:
    """Upsert the raw orders in ``source_dir`` into the core layer stored in ``output_dir``."""
    return merge_orders(build_core_table(spark, source_dir, "core_orders"), output_dir)


def merge_orders(source: DataFrame, output_dir: str) -> DataFrame:
    """Upsert typed orders into ``core_orders``, inserting new orders and updating changed ones.

    Only those rows are written, in one commit, so an interrupted merge is safe to retry. Orders
    missing from ``source`` are retained. Returns the full table with each order's ``action``:
    'insert', 'update' or 'same'.
    """
    table = open_orders_table(source.sparkSession, output_dir)
    payload = F.struct(*source.drop("order_id").columns)
    target, source = _filter_changed_days(table.read(), source)
    target = target.select("order_id", payload.alias("stored"))
    action = F.when(F.isnull("stored"), "insert").when(
        F.col("stored") != payload, "update"
    )
    compared = (
        source.join(target, "order_id", "left")
        .withColumn("action", action)
        .drop("stored")
    )
    changes = stage(compared.filter(F.isnotnull("action")), "order-changes")
    if changes.isEmpty():
        # An earlier merge may have been interrupted after writing but before updating the catalog.
        table.refresh_names()
    else:
        table.upsert(changes)
    merged = table.read().join(changes.select("order_id", "action"), "order_id", "left")
    return merged.fillna("same", "action")


def _filter_changed_days(target: DataFrame, source: DataFrame) -> list[DataFrame]:
    """Drop unchanged purchase days from both DataFrames to avoid shuffling them."""
    if may_have_duplicate_keys(target, "order_id") or may_have_duplicate_keys(
        source, "order_id"
    ):
        # With duplicate keys, an order's rows could span multiple days.
        return [target, source]
    dfs = [
        df.withColumn("day", F.to_date("order_purchase_ts")) for df in (target, source)
    ]
    changed_days = stage(find_changed_groups(*dfs, ["day"]), "days").withColumn(
        "changed", F.lit(True)
    )
    flagged_dfs = (join_lookup(df, F.broadcast(changed_days), "day") for df in dfs)
    needs_comparison = F.col("changed") | F.isnull("order_id")
    return [df.filter(needs_comparison).drop("day", "changed") for df in flagged_dfs]
