"""Price benchmarks: seller versus market, and product versus category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgauge.functions.measures import safe_divide, weighted_mean
from marketgauge.operators.medians import with_lower_median
from marketgauge.operators.skew import detect_hot_groups
from marketgauge.plans.core import Core
from marketgauge.sources.scratch import stage

CATEGORY_PRICE = "cat_median_of_medians"


def aggregate_price_points(items_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``units`` sold per product, price and any additional ``group_cols``."""
    return items_df.groupBy("product_id", *group_cols, "price").agg(
        F.count("*").alias("units")
    )


def with_median_price(
    core: Core, prices_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each product's unit-weighted ``median_price`` to ``aggregate_price_points`` output."""
    hot_keys = core.hot_items("product_id")
    if hot_keys is not None:
        prices_df = stage(prices_df, "price-points")
    product_keys = [*group_cols, "product_id"]
    return with_lower_median(
        prices_df, product_keys, "price", "median_price", hot=hot_keys, weight="units"
    )


def compute_price_indexes(
    core: Core, prices_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each seller's mean product price relative to the market median from price points."""
    return (
        with_median_price(core, prices_df, group_cols)
        .groupBy(*group_cols, "seller_id", "product_id")
        .agg(
            F.sum("units").alias("units_sold_product"),
            weighted_mean(F.col("price"), "units").alias("seller_avg_price"),
            F.max("median_price").alias("market_median_price"),
        )
        .withColumn(
            "price_index", safe_divide("seller_avg_price", "market_median_price")
        )
    )


def build_offers(core: Core) -> DataFrame:
    """Compute ``price_index`` per seller and product, including items with no matching order."""
    if core.sold_lines is None:
        return compute_price_indexes(
            core, aggregate_price_points(core.items, "seller_id")
        )
    by_price = core.sold_lines.groupBy("product_id", "seller_id", "price")
    return compute_price_indexes(core, by_price.agg(F.sum("units").alias("units")))


def with_category_price(
    products_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``CATEGORY_PRICE``: the median ``median_price`` of the products in each category."""
    products_df = stage(products_df, "products")
    category_keys = [*group_cols, "category_en"]
    hot_keys = detect_hot_groups(products_df, "category_en")
    return with_lower_median(
        products_df, category_keys, "median_price", CATEGORY_PRICE, hot=hot_keys
    )


def with_price_position(products_df: DataFrame) -> DataFrame:
    """Add the ratio of ``median_price`` to ``CATEGORY_PRICE``; null for uncategorized products."""
    category_price = F.when(F.isnotnull("category_en"), F.col(CATEGORY_PRICE))
    benchmarked_df = products_df.withColumn(CATEGORY_PRICE, category_price)
    return benchmarked_df.withColumn(
        "price_position", safe_divide("median_price", CATEGORY_PRICE)
    )
