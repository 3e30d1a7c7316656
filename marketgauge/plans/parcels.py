"""Per-order sales aggregations for metrics that count each order once.

A parcel is what one seller ships for one order. When ``order_id`` is not skewed, a single shuffle
on it covers the aggregation, the joins to the order facts and any later per-order step; bucketed
tables avoid that shuffle too. When ``order_id`` has a hot key, items are partially aggregated
before the shuffle, and the joins are planned so that Spark can split skewed partitions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from marketgauge.operators.joins import (
    broadcast_limit,
    join_lookup,
    may_have_duplicate_keys,
)
from marketgauge.plans.core import Core
from marketgauge.plans.marts import order_facts, with_product_and_seller, with_route
from marketgauge.plans.views import get_latest_review_scores
from marketgauge.sources.scratch import stage

ORDER_COLUMNS = ("customer_id", "purchase_date", "delivery_delay_days", "review_score")
ROUTE = ("distance_km",)
OUTCOME_COLUMNS = (*ORDER_COLUMNS, *ROUTE)


def group_items_by_order(core: Core, *keys: str) -> GroupedData:
    """Group order items by ``order_id`` and any additional ``keys``."""
    if core.is_bucketed or _has_hot_order(core):
        return core.items.groupBy("order_id", *keys)
    return core.items.repartition("order_id").groupBy("order_id", *keys)


def join_on_order(
    core: Core, aggregated_items: DataFrame, orders: DataFrame, how: str
) -> DataFrame:
    """Join aggregated ``group_items_by_order`` output to a table with one row per order."""
    if _has_hot_order(core):
        return join_lookup(aggregated_items, orders, "order_id", how)
    return aggregated_items.join(orders, "order_id", how)


def with_sales_columns(
    core: Core, aggregated_items: DataFrame, *columns: str
) -> DataFrame:
    """Inner join aggregated items to their orders and select the requested sales columns."""
    matched = join_on_order(core, aggregated_items, order_facts(core, columns), "inner")
    return with_route(
        core, with_product_and_seller(core, matched, columns), columns
    ).select(*columns)


def aggregate_parcels(core: Core, *extra_keys: str) -> DataFrame:
    """Aggregate units, revenue, freight and the earliest shipping deadline for each parcel.

    Includes parcels with no matching order. ``extra_keys`` are additional item columns to group by.
    """
    return group_items_by_order(core, "seller_id", *extra_keys).agg(
        F.count("*").alias("units"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
        F.count("freight_value").alias("charged_units"),
        F.min("shipping_limit_ts").alias("deadline"),
    )


def parcels(core: Core, *columns: str) -> DataFrame:
    """Return the requested totals and sales columns for each parcel with a matching order."""
    return with_sales_columns(core, aggregate_parcels(core), *columns)


def with_review(core: Core, totals: DataFrame) -> DataFrame:
    """Add the order's latest review score to parcel totals, even if the order record is missing."""
    return join_on_order(core, totals, get_latest_review_scores(core.reviews), "left")


def with_outcome(core: Core, totals: DataFrame) -> DataFrame:
    """Add the ``OUTCOME_COLUMNS`` to the output of ``aggregate_parcels``.

    Parcels with no matching order are kept with a null purchase date, because their reviews are
    still relevant to the seller's products.
    """
    return _with_distance(core, _with_order(core, totals))


def sold_lines(core: Core) -> DataFrame:
    """Return parcel totals and outcomes by product and price, the shared input for all scores."""
    if core.sold_lines is not None:
        return core.sold_lines
    return with_outcome(core, aggregate_parcels(core, "product_id", "price"))


def materialize_order_lines(
    core: Core, observe: Callable[[DataFrame], DataFrame] = lambda lines: lines
) -> DataFrame:
    """Materialize the join of items to orders so later scoring steps on ``core`` can reuse it.

    While an order's lines are still in the same partition, one line per seller is flagged
    ``opens_parcel`` and one per product ``opens_purchase``. Downstream steps count these flags,
    so they do not need ``order_id``.

    ``observe`` is applied to the lines twice: before the join and when they are staged.
    """
    if core.sold_lines is None:
        joined = _with_order(
            core, observe(aggregate_parcels(core, "product_id", "price"))
        )
        # If sellers is too large to broadcast, the join shuffles an order's lines across partitions.
        # Compute the flags first, unless duplicate join keys could give one line several distances.
        if core.sellers.count() > broadcast_limit(joined.sparkSession) and not (
            may_have_duplicate_keys(core.sellers, "seller_id")
            or may_have_duplicate_keys(core.customers, "customer_id")
        ):
            lines = _with_distance(core, _with_line_flags(joined))
        else:
            lines = _with_line_flags(_with_distance(core, joined))
        core.sold_lines = stage(observe(lines), "sold-lines")
    return core.sold_lines


def order_lines(core: Core, *columns: str) -> DataFrame:
    """Return the requested sales columns or ``units`` for each distinct product in a matched order."""
    lines = group_items_by_order(core, "product_id").agg(F.count("*").alias("units"))
    return with_sales_columns(core, lines, *columns)


def _with_order(core: Core, totals: DataFrame) -> DataFrame:
    joined = join_on_order(
        core, with_review(core, totals), order_facts(core, ROUTE), "left"
    )
    return joined.select(
        *totals.drop("deadline").columns, *ORDER_COLUMNS, "customer_zip"
    )


def _with_distance(core: Core, placed: DataFrame) -> DataFrame:
    enriched = with_route(core, with_product_and_seller(core, placed, ROUTE), ROUTE)
    return enriched.select(*placed.drop("customer_zip").columns, *ROUTE)


def _with_line_flags(lines: DataFrame) -> DataFrame:
    def is_first(*keys: Column | str) -> Column:
        return (
            F.row_number().over(Window.partitionBy("order_id", *keys).orderBy("price"))
            == 1
        )

    outcome_columns = [name for name in OUTCOME_COLUMNS if name in lines.columns]
    purchase_keys = ["product_id", "customer_id", F.isnull("purchase_date")]
    flags = {
        "opens_parcel": is_first("seller_id", *outcome_columns),
        "opens_purchase": is_first(*purchase_keys) & F.isnotnull("order_id"),
    }
    return lines.withColumns(flags).drop("order_id")


def _has_hot_order(core: Core) -> bool:
    return not core.is_bucketed and core.hot_items("order_id") is not None
