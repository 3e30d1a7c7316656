"""The core layer: eight tables with standardized column names and safely cast types.

This layer does no data cleansing: duplicates, orphaned IDs and invalid dates are preserved so that
row counts match the source. ``validate_raw_tables`` reports them.
"""

from collections.abc import Callable
from functools import partial
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.concurrency import run_concurrently
from marketgauge.functions.conversions import (
    exact_number,
    try_parse_timestamp,
    zip_number,
)
from marketgauge.functions.ids import ID_COLUMNS, pack_ids
from marketgauge.operators.joins import broadcast_if_small
from marketgauge.operators.profiling import profile_nulls
from marketgauge.operators.skew import detect_hot_groups, detect_hot_groups_by_key
from marketgauge.sources.buckets import BUCKET_KEY
from marketgauge.sources.growing_tables import KeyedTable
from marketgauge.sources.raw import read_raw
from marketgauge.sources.schemas import RAW_SCHEMAS
from marketgauge.sources.scratch import stage
from marketgauge.sources.tables import Table, output_table
from marketgauge.sources.versions import FULL


def typed_orders(raw: DataFrame) -> DataFrame:
    """Rename the five order timestamp columns to their standard names."""
    return raw.withColumnsRenamed(
        {
            "order_purchase_timestamp": "order_purchase_ts",
            "order_approved_at": "order_approved_ts",
            "order_delivered_carrier_date": "delivered_carrier_ts",
            "order_delivered_customer_date": "delivered_customer_ts",
            "order_estimated_delivery_date": "estimated_delivery_ts",
        }
    )


def typed_order_items(raw: DataFrame) -> DataFrame:
    """Cast order item amounts to decimal and parse the shipping deadline as a timestamp."""
    return raw.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        try_parse_timestamp("shipping_limit_date").alias("shipping_limit_ts"),
        exact_number("price").alias("price"),
        exact_number("freight_value").alias("freight_value"),
    )


def typed_payments(raw: DataFrame) -> DataFrame:
    """Cast payment amounts to decimal and rename the sequence column."""
    payments = raw.withColumn("payment_value", exact_number("payment_value"))
    return payments.withColumnRenamed("payment_sequential", "payment_seq")


def typed_reviews(raw: DataFrame) -> DataFrame:
    """Parse both review timestamps and drop the comment columns."""
    return raw.select(
        "review_id",
        "order_id",
        "review_score",
        try_parse_timestamp("review_creation_date").alias("review_created_ts"),
        try_parse_timestamp("review_answer_timestamp").alias("review_answered_ts"),
    )


def typed_products(raw: DataFrame, category_names: DataFrame) -> DataFrame:
    """Cast product measurements to decimal and translate categories to English where possible."""
    size_cols = [
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ]
    return raw.join(category_names, "product_category_name", "left").select(
        "product_id",
        F.coalesce("product_category_name_english", "product_category_name").alias(
            "category_en"
        ),
        *(exact_number(column).alias(column) for column in size_cols),
    )


def typed_addresses(raw: DataFrame, zip_column: str) -> DataFrame:
    """Replace the customer or seller zip string with an integer ``zip_prefix``."""
    parsed = raw.withColumn(zip_column, zip_number(zip_column))
    return parsed.withColumnRenamed(zip_column, "zip_prefix")


def typed_points(raw: DataFrame) -> DataFrame:
    """Return geolocation points as ``zip_prefix``, ``lat`` and ``lng``."""
    return raw.select(
        zip_number("geolocation_zip_code_prefix").alias("zip_prefix"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    )


def zip_centroids(raw: DataFrame) -> DataFrame:
    """Compute the mean latitude and longitude for each zip prefix."""
    by_zip = typed_points(raw).groupBy("zip_prefix")
    return by_zip.agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))


# Maps each core table to its transform function and raw input tables.
CORE_TABLES: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "core_orders": (typed_orders, ["raw_orders"]),
    "core_order_items": (typed_order_items, ["raw_order_items"]),
    "core_payments": (typed_payments, ["raw_payments"]),
    "core_reviews": (typed_reviews, ["raw_reviews"]),
    "core_products": (typed_products, ["raw_products", "raw_category_names"]),
    "core_customers": (
        partial(typed_addresses, zip_column="customer_zip_code_prefix"),
        ["raw_customers"],
    ),
    "core_sellers": (
        partial(typed_addresses, zip_column="seller_zip_code_prefix"),
        ["raw_sellers"],
    ),
    "core_geo_zip": (zip_centroids, ["raw_geolocation"]),
}


def build_core_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Build the core table ``name`` from the raw tables in ``source_dir``."""
    transform, input_tables = CORE_TABLES[name]
    return transform(
        *(read_raw(spark, source_dir, raw_name) for raw_name in input_tables)
    )


def open_orders_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the stored core orders table, which supports upserts between full builds."""
    empty_orders = spark.read.schema(RAW_SCHEMAS["raw_orders"]).parquet()
    return KeyedTable(
        spark, f"{folder}/core_orders", typed_orders(empty_orders).schema, ["order_id"]
    )


class Core:
    """Access to the core tables in a source directory, built from its raw tables if not stored.

    Tables are loaded lazily, so a job reads only those it uses. DataFrames passed as keyword
    arguments override the tables of the same name. Instances are thread-safe.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, **given: DataFrame
    ) -> None:
        self._spark = spark
        self._source_dir = source_dir
        self._tables = given
        self._packed_ids: set[str] = set()
        self._lookup_tables: dict[str, DataFrame] = {}
        self._hot_items: dict[str, Column | None] = {}
        self._lock = RLock()
        # Items joined to their orders, stored by ``materialize_order_lines`` for reuse across steps.
        self.sold_lines: DataFrame | None = None
        items_version = (
            "core_order_items" not in given
            and self._stored("core_order_items").latest()
        )
        self.is_bucketed = bool(items_version and items_version.buckets)

    orders = property(lambda self: self.table("core_orders"))
    items = property(lambda self: self.table("core_order_items"))
    payments = property(lambda self: self.table("core_payments"))
    reviews = property(lambda self: self.table("core_reviews"))
    products = property(lambda self: self.table("core_products"))
    customers = property(lambda self: self.table("core_customers"))
    sellers = property(lambda self: self.table("core_sellers"))
    geo_zip = property(lambda self: self.table("core_geo_zip"))

    def table(self, name: str) -> DataFrame:
        """Return one of ``CORE_TABLES``, loading it on first access."""
        with self._lock:
            if name not in self._tables:
                self._tables[name] = self._open(name)
            return pack_ids(self._tables[name], self._packed_ids)

    def lookup_table(self, name: str) -> DataFrame:
        """Return the named table, with a broadcast hint if it is small enough."""
        with self._lock:
            if name not in self._lookup_tables:
                self._lookup_tables[name] = broadcast_if_small(self.table(name))
            return self._lookup_tables[name]

    def hot_items(self, key: str) -> Column | None:
        """Return the items' hot group predicate by order or product, detecting both in one pass."""
        with self._lock:
            if not self._hot_items:
                self._hot_items = detect_hot_groups_by_key(
                    self.items, ["order_id", "product_id"]
                )
            return self._hot_items[key]

    def replacing(self, **overrides: DataFrame) -> "Core":
        """Return a copy with the named tables overridden."""
        updated = Core(self._spark, self._source_dir, **(self._tables | overrides))
        updated._packed_ids = self._packed_ids
        updated.is_bucketed = self.is_bucketed and "core_order_items" not in overrides
        return updated

    def with_packed_ids(self) -> "Core":
        """Return a copy with IDs packed to reduce shuffle size; results need ``unpack_ids``.

        If the tables are bucketed, the bucket key stays unpacked to preserve their bucketing.
        """
        packed = self.replacing()
        packed._packed_ids = (
            ID_COLUMNS - {BUCKET_KEY} if self.is_bucketed else ID_COLUMNS
        )
        return packed

    def stored_or(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the named table from the source directory, falling back to ``compute`` if absent."""
        table = self._stored(name)
        return table.read() if table.latest() else compute()

    def _stored(self, name: str) -> Table:
        return Table(self._spark, f"{self._source_dir}/{name}")

    def _open(self, name: str) -> DataFrame:
        if self._stored(name).latest():
            return self._stored(name).read()
        df = build_core_table(self._spark, self._source_dir, name)
        # Materialize the centroids so Spark can tell that they are small enough to broadcast.
        return stage(df, name) if name == "core_geo_zip" else df


def store_core_table(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    name: str,
    label: str = FULL,
    buckets: int = 0,
) -> DataFrame:
    """Rebuild a core table from the raw tables, overwrite it and return the stored result."""
    df = build_core_table(spark, source_dir, name)
    buckets = buckets if BUCKET_KEY in df.columns else 0
    if buckets and detect_hot_groups(df, BUCKET_KEY) is not None:
        raise ValueError(
            f"One order holds too much of {name} for a bucket; run without buckets"
        )
    return output_table(spark, output_dir, name).replace(df, label, buckets)


def build_core_layer(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int = 0,
) -> DataFrame:
    """Write all eight core tables and return row and null counts for each stored column.

    A failed or interrupted write leaves that table's previous version intact.

    If ``buckets`` is set, orders, items, payments and reviews are written in that many buckets by
    order ID. This adds a sort at write time but saves downstream jobs from shuffling items by order.
    The job fails if an order is hot, since its bucket would be a straggler in every downstream job.
    """
    write_table = partial(
        store_core_table, spark, source_dir, output_dir, buckets=buckets
    )
    return profile_nulls(run_concurrently(spark, write_table, CORE_TABLES))


def core_orders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all orders, regardless of status, with standardized timestamp column names."""
    return store_core_table(spark, source_dir, output_dir, "core_orders")


def core_order_items(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write order items with decimal amounts; unparseable shipping deadlines become null."""
    return store_core_table(spark, source_dir, output_dir, "core_order_items")


def core_payments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write payments with decimal amounts, so that their sums don't depend on row order."""
    return store_core_table(spark, source_dir, output_dir, "core_payments")


def core_reviews(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write review scores without free-text columns; unparseable timestamps become null."""
    return store_core_table(spark, source_dir, output_dir, "core_reviews")


def core_products(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write products with English category names, falling back to the untranslated name."""
    return store_core_table(spark, source_dir, output_dir, "core_products")


def core_customers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write customer records with ``zip_prefix`` as the join key to the zip centroids."""
    return store_core_table(spark, source_dir, output_dir, "core_customers")


def core_sellers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sellers with ``zip_prefix`` as the join key to the zip centroids."""
    return store_core_table(spark, source_dir, output_dir, "core_sellers")


def core_geo_zip(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one centroid per zip prefix, used for all distance calculations."""
    return store_core_table(spark, source_dir, output_dir, "core_geo_zip")
