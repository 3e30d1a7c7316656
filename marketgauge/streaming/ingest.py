"""Streaming versions of the core order items, the order views and the sales mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.plans.core import (
    Core,
    typed_order_items,
    typed_payments,
    typed_reviews,
)
from marketgauge.plans.marts import MART_COLUMNS, build_sales
from marketgauge.plans.views import get_latest_reviews, aggregate_payments
from marketgauge.sources.scratch import Workspace
from marketgauge.streaming.runner import (
    ALL_AT_ONCE,
    IN_BATCHES,
    Pace,
    StreamJob,
    deduplicate_stream,
)

SALES_COLUMNS = (*MART_COLUMNS, "distance_km")

# Largest batch, in items, whose join keys are small enough to broadcast (about 60 MB per column).
MAX_BROADCAST_ITEMS = 1_000_000


def stream_order_items_once(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = IN_BATCHES,
) -> DataFrame:
    """Deduplicate incoming order items, cast their columns and append them to a table."""
    job = StreamJob(spark, source_dir, output_dir, "order_items_once", pace)
    new_items = deduplicate_stream(
        job.read("raw_order_items"), ["order_id", "order_item_id"]
    )
    return job.append(typed_order_items(new_items))


def stream_reviews_latest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = IN_BATCHES,
) -> DataFrame:
    """Upsert the latest review for each order, ignoring older reviews that arrive late."""
    job = StreamJob(spark, source_dir, output_dir, "reviews_latest", pace)
    return job.upsert(
        get_latest_reviews(typed_reviews(job.read("raw_reviews"))), ["order_id"]
    )


def stream_payments_by_order(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = IN_BATCHES,
) -> DataFrame:
    """Upsert the payment count, total, types and installments for each order."""
    job = StreamJob(spark, source_dir, output_dir, "payments_by_order", pace)
    payments = typed_payments(job.read("raw_payments"))
    return job.upsert(
        aggregate_payments(payments, F.count("*").alias("payment_rows")), ["order_id"]
    )


def stream_sales_with_distance(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = ALL_AT_ONCE,
) -> DataFrame:
    """Append incoming items to a sales mart enriched with distances, and return the mart.

    Items with no matching order are quarantined in the ``unknown_orders`` table next to the mart.
    Every micro-batch rereads the static tables, so a backlog is best processed in a single batch.
    """
    job = StreamJob(spark, source_dir, output_dir, "sales_with_distance", pace)
    items = typed_order_items(job.read("raw_order_items"))
    core = Core(spark, source_dir)
    broadcast_threshold = min(MAX_BROADCAST_ITEMS, core.orders.count() // 2)
    mart_table = job.append_table(build_sales(core, *SALES_COLUMNS).schema)
    quarantine_table = job.append_table(items.schema, "unknown_orders")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        batch_core = core.replacing(core_order_items=batch_df)
        if batch_df.count() <= broadcast_threshold:
            batch_core = _filter_to_referenced_rows(batch_core)
        with Workspace(spark) as workspace:
            sales = build_sales(
                batch_core, *SALES_COLUMNS, "shipping_limit_ts", unknown_orders=True
            )
            sales = workspace.stage(sales, "sales")
            quarantine_table.append(sales.filter(F.isnull("purchase_date")), label)
            mart_table.append(sales.filter(F.isnotnull("purchase_date")), label)

    job.for_each_batch(items, write_batch)
    return mart_table.read()


def _filter_to_referenced_rows(core: Core) -> Core:
    """Filter core tables to the rows a small item batch references, avoiding full-table shuffles."""

    def broadcast_semi_join(
        df: DataFrame, keys_df: DataFrame, join_key: str
    ) -> DataFrame:
        return df.join(
            F.broadcast(keys_df.select(join_key).distinct()), join_key, "left_semi"
        )

    orders = broadcast_semi_join(core.orders, core.items, "order_id")
    return core.replacing(
        core_orders=orders,
        core_payments=broadcast_semi_join(core.payments, core.items, "order_id"),
        core_reviews=broadcast_semi_join(core.reviews, core.items, "order_id"),
        core_products=broadcast_semi_join(core.products, core.items, "product_id"),
        core_sellers=broadcast_semi_join(core.sellers, core.items, "seller_id"),
        core_customers=broadcast_semi_join(core.customers, orders, "customer_id"),
    )
