"""Merchandising reports: top products and sellers, recommendations and monthly sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.measures import denoised, is_late, safe_divide
from marketgauge.operators.cooccurrence import frequent_pairs
from marketgauge.operators.joins import join_lookup
from marketgauge.operators.top_lists import (
    select_top_unowned_items,
    top_per_group,
    with_positions,
)
from marketgauge.plans.core import Core
from marketgauge.plans.marts import build_sales
from marketgauge.plans.prices import build_offers
from marketgauge.plans.products import product_ratings
from marketgauge.plans.sellers import seller_ratings
from marketgauge.sources.scratch import stage


def top_products_per_category(
    spark: SparkSession, source_dir: str, *, count: int = 5
) -> DataFrame:
    """Return each category's top-scoring products, breaking ties by most units, then lowest ID."""
    sort_order = [F.desc("overall_product_score"), F.desc("units_sold"), "product_id"]
    scores = product_ratings(Core(spark, source_dir))
    return top_per_group(scores, ["category_en"], sort_order, count).select(
        "category_en",
        "place",
        "product_id",
        "units_sold",
        "overall_product_score",
        "product_tier",
    )


def best_seller_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's top-scoring seller outside the RISKY tier, with their price index."""
    core = Core(spark, source_dir)
    seller_cols = ["seller_id", "overall_seller_score", "seller_tier"]
    eligible_sellers = (
        seller_ratings(core)
        .filter(F.col("seller_tier") != "RISKY")
        .select(*seller_cols)
    )
    sort_key = (-denoised("overall_seller_score")).alias("merit")
    return (
        join_lookup(build_offers(core), eligible_sellers, "seller_id", "inner")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("candidates"),
            F.min(F.struct(sort_key, *seller_cols, "price_index")).alias("best"),
        )
        .select("product_id", "candidates", "best.*")
        .drop("merit")
    )


def customer_product_suggestions(
    spark: SparkSession,
    source_dir: str,
    *,
    count: int = 3,
    tiers: Sequence[str] = ("HERO", "STRONG"),
) -> DataFrame:
    """Recommend the top-scoring unpurchased products in each customer's most purchased category."""
    core = Core(spark, source_dir)
    product_cols = ["category_en", "product_id", "overall_product_score"]
    candidates = (
        product_ratings(core)
        .filter(F.col("product_tier").isin(*tiers))
        .select(*product_cols)
    )
    ranked_candidates = with_positions(
        candidates, ["category_en"], [F.desc("overall_product_score"), "product_id"]
    )

    purchase_keys = ["customer_id", "category_en", "product_id"]
    purchases = (
        build_sales(core, *purchase_keys)
        .filter(F.isnotnull("category_en"))
        .groupBy(*purchase_keys)
        .count()
    )
    purchases = stage(purchases, "bought")
    top_category = F.min(F.struct(-F.col("units"), "category_en"))["category_en"]
    preferred_categories = (
        purchases.groupBy("customer_id", "category_en")
        .agg(F.sum("count").alias("units"))
        .groupBy("customer_id")
        .agg(top_category.alias("category_en"))
    )
    owned_products = purchases.select("customer_id", "product_id")
    suggestions = select_top_unowned_items(
        preferred_categories, ranked_candidates, owned_products, ["category_en"], count
    )
    return suggestions.select("customer_id", "place", *product_cols)


def products_bought_together(
    spark: SparkSession, source_dir: str, *, min_orders: int = 3
) -> DataFrame:
    """Return confidence and lift for product pairs that share at least ``min_orders`` orders."""
    items = Core(spark, source_dir).items.select("order_id", "product_id")
    basket_items = stage(items.distinct().toDF("basket", "item"), "baskets")
    total_orders = basket_items.agg(F.count_distinct("basket")).scalar()
    pairs = frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b"
    )
    return pairs.withColumns(
        {
            "confidence_a_to_b": safe_divide("orders_both", "orders_a"),
            "confidence_b_to_a": safe_divide("orders_both", "orders_b"),
            "lift": safe_divide("orders_both", "orders_a")
            * total_orders
            / F.col("orders_b"),
        }
    )


def monthly_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales, review and late delivery metrics by month and category, with monthly totals.

    The first aggregation produces one row per seller and one per order, at both the category and
    month levels. The second counts those rows and sums the per-seller subtotals. Two distinct
    counts under a rollup would expand every sale to six rows instead of four.
    """
    month_keys = ["purchase_year", "purchase_month"]
    levels = [month_keys, [*month_keys, "category_en"]]
    group_keys = [*month_keys, "category_en", "seller_id", "order_id"]
    measure_cols = ["price", "freight_value", "review_score", "delivery_delay_days"]
    grouping_sets = [
        [*level, id_col] for level in levels for id_col in ("seller_id", "order_id")
    ]
    is_seller_row = F.grouping("seller_id") == 0
    agg_exprs = {
        "units": F.count("*"),
        "revenue": F.sum("price"),
        "freight": F.sum("freight_value"),
        "stars": F.sum("review_score"),
        "reviewed": F.count("review_score"),
        "late": F.count_if(is_late()),
    }
    partial_aggs = (
        build_sales(Core(spark, source_dir), *group_keys, *measure_cols)
        .groupingSets(grouping_sets, *group_keys)
        .agg(
            (F.grouping("category_en") == 1).alias("is_total"),
            *(
                F.when(is_seller_row, expr).alias(name)
                for name, expr in agg_exprs.items()
            ),
        )
    )
    return partial_aggs.groupBy(*month_keys, "is_total", "category_en").agg(
        F.sum("units").alias("units"),
        F.count("order_id").alias("orders"),
        F.count("seller_id").alias("sellers"),
        F.sum("revenue").alias("revenue"),
        F.sum("freight").alias("freight"),
        F.try_divide(F.sum("stars"), F.sum("reviewed")).alias("avg_review"),
        (F.sum("late") / F.sum("units")).alias("late_rate"),
    )
