"""The five catalog views over the core tables, defined in SQL because persistent views require it.

The views are not materialized, persist across sessions and reflect every write to the core tables.
They return the same rows as the DataFrames in ``views`` and ``marts``.
"""

from pyspark.sql import SparkSession

from marketgauge.functions.geo import EARTH_RADIUS_KM
from marketgauge.plans.marts import MART_COLUMNS
from marketgauge.sources.tables import quoted

# Maps dataset names to catalog view names.
VIEW_NAMES = {
    "reviews_latest": "v_reviews_latest",
    "orders_enriched": "v_orders_enriched",
    "payments_by_order": "v_payments_by_order",
    "sales_mart": "v_sales",
    "sales_with_distance": "v_sales_with_distance",
}

ORDER_VIEWS = {
    "v_reviews_latest": """
        SELECT order_id,
            max(struct(review_answered_ts, review_id, review_score)).review_score AS review_score
        FROM {db}.core_reviews
        GROUP BY order_id""",
    "v_orders_enriched": """
        SELECT *,
            date(order_purchase_ts) AS purchase_date,
            bigint(year(order_purchase_ts)) AS purchase_year,
            bigint(month(order_purchase_ts)) AS purchase_month,
            bigint(datediff(delivered_customer_ts, order_purchase_ts)) AS leadtime_days,
            bigint(datediff(delivered_customer_ts, estimated_delivery_ts)) AS delivery_delay_days
        FROM {db}.core_orders""",
    "v_payments_by_order": """
        SELECT order_id,
            sum(payment_value) AS payment_total,
            CASE WHEN count(payment_type) > 0
                THEN array_join(sort_array(collect_set(payment_type)), ',')
            END AS payment_types,
            max(payment_installments) AS max_installments
        FROM {db}.core_payments
        GROUP BY order_id""",
}

SALES_VIEWS = {
    "v_sales": """
        SELECT {mart_columns}
        FROM {v_orders_enriched}
        LEFT JOIN {db}.v_reviews_latest USING (order_id)
        LEFT JOIN {db}.v_payments_by_order USING (order_id)
        JOIN (
            SELECT *, price + freight_value AS gross_item_value
            FROM {core_order_items} LEFT JOIN {core_products} USING (product_id)
        ) USING (order_id)""",
    "v_sales_with_distance": """
        SELECT * EXCEPT (haversine),
            2 * {radius}D * atan2(sqrt(abs(haversine)), sqrt(abs(1 - haversine))) AS distance_km
        FROM (
            SELECT sale.*,
                pow(sin(radians(shop.lat - home.lat) / 2), 2)
                    + cos(radians(home.lat)) * cos(radians(shop.lat))
                    * pow(sin(radians(shop.lng - home.lng) / 2), 2) AS haversine
            FROM ({v_sales}) sale
            LEFT JOIN {core_customers} buyer ON buyer.customer_id = sale.customer_id
            LEFT JOIN {core_sellers} vendor ON vendor.seller_id = sale.seller_id
            LEFT JOIN {core_geo_zip} home ON home.zip_prefix = buyer.zip_prefix
            LEFT JOIN {core_geo_zip} shop ON shop.zip_prefix = vendor.zip_prefix
        )""",
}

# Maps each lookup table used by the sales views to its join key and attribute columns.
LOOKUPS = {
    "core_products": ("product_id", ["category_en"]),
    "core_customers": ("customer_id", ["zip_prefix"]),
    "core_sellers": ("seller_id", ["zip_prefix"]),
    "core_geo_zip": ("zip_prefix", ["lat", "lng"]),
}


def create_views(spark: SparkSession, database: str) -> None:
    """Create or replace the five views in a database that holds the core tables."""
    db = quoted(database)
    definitions = {
        name: definition.format(db=db) for name, definition in ORDER_VIEWS.items()
    }
    definitions |= {name: _build_sales_view_sql(db, name) for name in SALES_VIEWS}
    for name, definition in definitions.items():
        spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS {definition}")


def _build_sales_view_sql(db: str, name: str) -> str:
    """Build the SQL for one of ``SALES_VIEWS`` so that queries join only the ``LOOKUPS`` they use.

    Spark eliminates an unused lookup join, and its shuffle of all sales, only if the table is
    grouped by its join key. That grouping is safe only when keys are unique. Any load can introduce
    duplicates, so each read checks the key hashes and empties the union branch that doesn't apply.

    ``repeats`` has at most one row. It is applied as a join because Spark prunes a scan joined to
    an empty relation, but would scan the whole table to evaluate a filter that matches no rows.
    """
    tables = ["v_orders_enriched", "core_order_items", *LOOKUPS]
    hashes = " UNION ALL ".join(
        f"SELECT xxhash64('{key}', {key}) AS key FROM {table} WHERE {key} IS NOT NULL"
        for table, (key, _) in LOOKUPS.items()
    )

    def build_branch_sql(has_duplicates: bool) -> str:
        params = dict(
            db=db, mart_columns=", ".join(MART_COLUMNS), radius=EARTH_RADIUS_KM
        )
        for table in tables:
            params[table] = (
                f"(SELECT * FROM {table} SEMI JOIN repeats)"
                if has_duplicates
                else table
            )
        if not has_duplicates:
            params["core_order_items"] = (
                "(SELECT * FROM core_order_items ANTI JOIN repeats)"
            )
            for table, (key, columns) in LOOKUPS.items():
                aggregates = ", ".join(
                    f"first({column}) AS {column}" for column in columns
                )
                params[table] = (
                    f"(SELECT {key}, {aggregates} FROM {table} GROUP BY {key})"
                )
        return SALES_VIEWS[name].format(
            v_sales=SALES_VIEWS["v_sales"].format(**params), **params
        )

    return f"""
        WITH {", ".join(f"{table} AS (SELECT * FROM {db}.{table})" for table in tables)},
            repeats AS (SELECT true AS found FROM ({hashes}) HAVING count(*) > count(DISTINCT key))
        {build_branch_sql(has_duplicates=False)}
        UNION ALL
        {build_branch_sql(has_duplicates=True)}"""
