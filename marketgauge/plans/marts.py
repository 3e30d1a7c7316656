"""Sales fact table: one row per sold unit, enriched with order, product and route attributes.

Spark cannot eliminate an unused join to a plain table, so callers specify the columns they need
and only the tables providing those columns are read and shuffled.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.geo import great_circle_km, point_from_prefix
from marketgauge.operators.joins import join_lookup
from marketgauge.plans.core import Core
from marketgauge.plans.views import (
    with_order_date_metrics,
    get_latest_review_scores,
    aggregate_payments,
    publish,
)

MART_COLUMNS = (
    "order_id",
    "customer_id",
    "purchase_date",
    "purchase_year",
    "purchase_month",
    "order_item_id",
    "product_id",
    "category_en",
    "seller_id",
    "price",
    "freight_value",
    "gross_item_value",
    "payment_total",
    "payment_types",
    "max_installments",
    "leadtime_days",
    "delivery_delay_days",
    "review_score",
)

PAYMENT_COLUMNS = {"payment_total", "payment_types", "max_installments"}
PRODUCT_COLUMNS = {"category_en", "weight_g", "volume_cm3"}
ROUTE_COLUMNS = {
    "distance_km",
    "customer_lat",
    "customer_lng",
    "seller_lat",
    "seller_lng",
}
CUSTOMER_COLUMNS = {
    "customer_known",
    "customer_unique_id",
    "customer_state",
    "customer_zip",
}
SELLER_COLUMNS = {"seller_known", "seller_state", "seller_zip"}


def order_facts(core: Core, columns: Collection[str]) -> DataFrame:
    """Return orders with date metrics, joining customers, reviews and payments as needed."""
    orders_df = with_order_date_metrics(core.orders)
    if (CUSTOMER_COLUMNS | ROUTE_COLUMNS).intersection(columns):
        orders_df = join_lookup(
            orders_df, _select_addresses(core.customers, "customer"), "customer_id"
        )
    # These tables have one row per order, so the joins have no skew and share one partitioning.
    if "review_score" in columns:
        orders_df = orders_df.join(
            get_latest_review_scores(core.reviews), "order_id", "left"
        )
    if PAYMENT_COLUMNS.intersection(columns):
        orders_df = orders_df.join(
            aggregate_payments(core.payments), "order_id", "left"
        )
    return orders_df


def get_product_attributes(core: Core) -> DataFrame:
    """Return each product's category, with its package weight and volume as doubles."""
    length, width, height = (
        F.col(f"product_{dimension}_cm").cast("double")
        for dimension in ("length", "width", "height")
    )
    return core.products.select(
        "product_id",
        "category_en",
        F.col("product_weight_g").cast("double").alias("weight_g"),
        (length * width * height).alias("volume_cm3"),
    )


def with_product_and_seller(
    core: Core, df: DataFrame, columns: Collection[str]
) -> DataFrame:
    """Join product attributes and the seller's address as required by ``columns``."""
    if PRODUCT_COLUMNS.intersection(columns):
        df = join_lookup(df, get_product_attributes(core), "product_id")
    if (SELLER_COLUMNS | ROUTE_COLUMNS).intersection(columns):
        df = join_lookup(
            df,
            _select_addresses(core.lookup_table("core_sellers"), "seller"),
            "seller_id",
        )
    return df


def with_route(core: Core, df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Add customer and seller centroids and their ``distance_km`` if required by ``columns``.

    ``df`` must contain ``customer_zip`` and ``seller_zip``. A missing centroid yields nulls.
    """
    if not ROUTE_COLUMNS.intersection(columns):
        return df
    centroids_df = core.lookup_table("core_geo_zip")
    for role in ("customer", "seller"):
        renames = {
            "zip_prefix": f"{role}_zip",
            "lat": f"{role}_lat",
            "lng": f"{role}_lng",
        }
        df = df.join(centroids_df.withColumnsRenamed(renames), f"{role}_zip", "left")
    return df.withColumn(
        "distance_km",
        great_circle_km(point_from_prefix("customer_"), point_from_prefix("seller_")),
    )


def build_sales(core: Core, *columns: str, unknown_orders: bool = False) -> DataFrame:
    """Return ``columns`` for every sold unit with a matching order, regardless of order status.

    If ``unknown_orders`` is set, unmatched units are also kept, with a null purchase date.
    """
    orders_df = order_facts(core, columns)
    how = "left" if unknown_orders else "inner"
    if core.is_bucketed:
        joined_df = with_product_and_seller(
            core, core.items.join(orders_df, "order_id", how), columns
        )
    else:
        # Orders contribute most of the columns, so join them last to avoid shuffling wide rows.
        joined_df = join_lookup(
            with_product_and_seller(core, core.items, columns),
            orders_df,
            "order_id",
            how,
        )
    sales_df = joined_df.withColumn(
        "gross_item_value", F.col("price") + F.col("freight_value")
    )
    return with_route(core, sales_df, columns).select(*columns)


def _select_addresses(df: DataFrame, role: str) -> DataFrame:
    flagged_df = df.withColumn(f"{role}_known", F.lit(True))
    return flagged_df.withColumnRenamed("zip_prefix", f"{role}_zip")


def sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``v_sales``: every sold unit with its dates, category, payments, delay and review.

    ``payment_total`` is an order-level value repeated on each unit, so summing it overcounts.
    """
    return publish(build_sales(Core(spark, source_dir), *MART_COLUMNS), "v_sales")


def sales_with_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``v_sales_with_distance``: the sales with the kilometres from seller to customer."""
    sales_df = build_sales(Core(spark, source_dir), *MART_COLUMNS, "distance_km")
    return publish(sales_df, "v_sales_with_distance")
