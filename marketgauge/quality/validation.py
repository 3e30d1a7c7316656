"""Validate raw table keys, referential integrity and formats, and store the failing rows."""

from collections.abc import Callable, Sequence
from functools import cache, partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.conversions import try_parse_timestamp
from marketgauge.operators.joins import join_lookup, union_all
from marketgauge.sources.raw import read_raw
from marketgauge.sources.schemas import REQUIRED_COLUMNS, UNIQUE_KEYS
from marketgauge.sources.tables import output_table

RawTables = Callable[[str], DataFrame]

# A check takes the DataFrame to validate and a loader for the other raw tables. It returns the
# failing rows with ``occurrences``, the number of failures that each row represents.
Check = Callable[[DataFrame, RawTables], DataFrame]


def condition_check(condition: Callable[[], Column]) -> Check:
    """Build a check that flags rows matching ``condition``."""
    return lambda df, _: _with_single_occurrence(df.filter(condition()))


def timestamp_check(column: str) -> Check:
    """Build a check that flags non-null timestamps that the core layer would parse as null."""
    return condition_check(
        lambda: F.isnotnull(column) & try_parse_timestamp(column).isNull()
    )


def zip_check(column: str) -> Check:
    """Build a check that flags zip codes that are null or would fail the core layer's cast."""
    return condition_check(lambda: F.col(column).try_cast("bigint").isNull())


def foreign_key_check(key: str, referenced_table: str) -> Check:
    """Build a check that flags rows whose key has no match in ``referenced_table``."""

    def check(df: DataFrame, raw: RawTables) -> DataFrame:
        return _with_single_occurrence(
            join_lookup(
                df, raw(referenced_table).select(key).distinct(), key, "left_anti"
            )
        )

    return check


def unique_key_check(key_cols: Sequence[str]) -> Check:
    """Build a check that returns one row per duplicate key, counting the rows beyond the first."""

    def check(df: DataFrame, _: RawTables) -> DataFrame:
        duplicate_counts = df.groupBy(*key_cols).agg(
            (F.count("*") - 1).alias("occurrences")
        )
        duplicates = join_lookup(
            df, duplicate_counts.filter(F.col("occurrences") > 0), key_cols, "inner"
        )
        return (
            duplicates.groupBy(*key_cols)
            .agg(F.max(F.struct("*")).alias("copy"))
            .select("copy.*")
        )

    return check


def untranslated(products: DataFrame, raw: RawTables) -> DataFrame:
    """Return products whose category has no English name."""
    translations = raw("raw_category_names").filter(
        F.isnotnull("product_category_name_english")
    )
    categorised = products.filter(F.isnotnull("product_category_name"))
    return _with_single_occurrence(
        join_lookup(categorised, translations, "product_category_name", "left_anti")
    )


CHECKS: dict[str, dict[str, Check]] = {
    "raw_order_items": {
        "item_repeated": unique_key_check(["order_id", "order_item_id"]),
        "item_no_order": foreign_key_check("order_id", "raw_orders"),
        "item_no_product": foreign_key_check("product_id", "raw_products"),
        "item_no_seller": foreign_key_check("seller_id", "raw_sellers"),
        "item_bad_time": timestamp_check("shipping_limit_date"),
    },
    "raw_orders": {
        "order_no_customer": foreign_key_check("customer_id", "raw_customers"),
        "order_no_items": foreign_key_check("order_id", "raw_order_items"),
        "order_time_reversed": condition_check(
            lambda: F.col("order_delivered_customer_date")
            < F.col("order_purchase_timestamp")
        ),
    },
    "raw_payments": {
        "payment_repeated": unique_key_check(["order_id", "payment_sequential"]),
        "payment_no_order": foreign_key_check("order_id", "raw_orders"),
    },
    "raw_reviews": {
        "review_no_order": foreign_key_check("order_id", "raw_orders"),
        "review_bad_score": condition_check(
            lambda: F.isnull("review_score") | ~F.col("review_score").between(1, 5)
        ),
        "review_bad_time": timestamp_check("review_answer_timestamp"),
    },
    "raw_products": {"product_untranslated": untranslated},
    "raw_customers": {"customer_bad_zip": zip_check("customer_zip_code_prefix")},
    "raw_sellers": {"seller_bad_zip": zip_check("seller_zip_code_prefix")},
    "raw_geolocation": {"geo_bad_zip": zip_check("geolocation_zip_code_prefix")},
}


def validate_raw_tables(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all ``CHECKS`` and return the checked and failed row counts for each.

    Invalid values never raise an error. Failing rows are stored as JSON in the ``failed_rows``
    table, along with the check name.
    """
    raw = cache(partial(read_raw, spark, source_dir))
    failures = union_all(
        check(raw(table), raw).select(
            F.lit(name).alias("check_name"),
            F.lit(table).alias("table_name"),
            F.to_json(F.struct(*raw(table).columns)).alias("row"),
            "occurrences",
        )
        for table, checks in CHECKS.items()
        for name, check in checks.items()
    )
    stored_failures = output_table(spark, output_dir, "failed_rows").replace(failures)
    failed_counts = stored_failures.groupBy("check_name").agg(
        F.sum("occurrences").alias("failed_rows")
    )
    table_counts = union_all(
        raw(table).agg(
            F.lit(list(checks)).alias("checks"), F.count("*").alias("checked_rows")
        )
        for table, checks in CHECKS.items()
    )
    checked_counts = table_counts.select(
        F.explode("checks").alias("check_name"), "checked_rows"
    )
    return checked_counts.join(failed_counts, "check_name", "left").fillna(
        0, "failed_rows"
    )


def validate_raw_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows with missing required values and rows with duplicate keys in each table.

    The jobs tolerate failures from ``validate_raw_tables``, but assume these two counts are 0: a
    duplicate product or translation would double its sales in every mart and score.
    """

    def count_violations(table: str, required_cols: Sequence[str]) -> DataFrame:
        key = UNIQUE_KEYS.get(table)
        duplicate_count = F.count(key) - F.count_distinct(key) if key else F.lit(0)
        return read_raw(spark, source_dir, table).agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("checked_rows"),
            F.count_if(reduce(or_, map(F.isnull, required_cols))).alias(
                "incomplete_rows"
            ),
            duplicate_count.alias("duplicate_keys"),
        )

    return union_all(
        count_violations(*table_spec) for table_spec in REQUIRED_COLUMNS.items()
    )


def _with_single_occurrence(df: DataFrame) -> DataFrame:
    return df.withColumn("occurrences", F.lit(1).cast("bigint"))
