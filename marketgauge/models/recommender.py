"""Recommend new products based on each customer's category affinity and product popularity.

A customer's next purchase is modeled as a choice of category, then of a product within it by
popularity. A category's probability is its share of the customer's purchases, smoothed toward its
market share with ``prior`` pseudo-purchases. The prior strength is fitted to the data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.operators.joins import join_lookup
from marketgauge.operators.top_lists import (
    select_top_unowned_items,
    top_per_group,
    with_positions,
)
from marketgauge.plans.core import Core
from marketgauge.plans.marts import build_sales
from marketgauge.plans.views import get_as_of_date
from marketgauge.sources.scratch import stage

CUSTOMER_KEY = "customer_unique_id"
PRIORS = (4, 0.5, 1, 2, 8, 16, 32, 128, 1024)
VALIDATION_DAYS = 180


def product_recommender(
    spark: SparkSession, source_dir: str, *, count: int = 10, held_out_days: int = 90
) -> DataFrame:
    """Recommend the products each customer is most likely to buy next, excluding past purchases.

    The last ``held_out_days`` are held out, so recommendations can be evaluated against later
    purchases. Set it to 0 for production use.
    """
    core = Core(spark, source_dir)
    cutoff = get_as_of_date(core.orders, held_out_days)
    purchase_keys = [CUSTOMER_KEY, "category_en", "product_id"]
    purchases = (
        build_sales(core, *purchase_keys, "purchase_date")
        .filter(F.isnotnull(CUSTOMER_KEY) & (F.col("purchase_date") <= cutoff))
        .groupBy(*purchase_keys)
        .agg(
            (F.min("purchase_date") > F.date_sub(cutoff, VALIDATION_DAYS)).alias(
                "is_recent"
            )
        )
    )
    return recommend(stage(purchases, "bought"), count)


def recommend(purchases: DataFrame, count: int) -> DataFrame:
    """Return each customer's exact top ``count`` products without scoring the full catalog.

    Products within a category are ranked by popularity, and all categories a customer has not
    bought from have the same weight. The only candidates needed are therefore the top unpurchased
    products in the customer's own categories and in the global ranking.
    """
    popularity = purchases.groupBy("category_en", "product_id").agg(
        F.count("*").alias("buyers")
    )
    popularity = stage(popularity, "popularity")
    market_share = F.sum("buyers") / F.lit(popularity.agg(F.sum("buyers")).first()[0])
    category_shares = popularity.groupBy("category_en").agg(
        market_share.alias("market_share")
    )
    preferences = purchases.groupBy(CUSTOMER_KEY, "category_en").agg(
        F.count("*").alias("products"), F.count_if("is_recent").alias("recent_products")
    )
    preferences = stage(
        join_lookup(preferences, category_shares, "category_en"), "tastes"
    )

    ranking_keys = ["is_market", "category_en"]
    candidates = popularity.select(
        "product_id", "buyers", _explode_category_and_global()
    )
    rankings = with_positions(
        candidates, ranking_keys, [F.desc("buyers"), "product_id"]
    )
    affinity = F.when(F.col("is_market"), 0).otherwise(
        F.col("products") / F.col("market_share")
    )
    requests = (
        preferences.select(
            CUSTOMER_KEY, "products", "market_share", _explode_category_and_global()
        )
        .select(
            CUSTOMER_KEY,
            *ranking_keys,
            (affinity + fit_prior(preferences)).alias("appetite")
        )
        .distinct()
    )
    # Each customer has at most ``count`` candidates per category, so a shuffle by customer is safe.
    scored = (
        select_top_unowned_items(
            requests,
            rankings,
            purchases.select(CUSTOMER_KEY, "product_id"),
            ranking_keys,
            count,
        )
        .select(
            CUSTOMER_KEY,
            "product_id",
            (F.col("buyers") * F.col("appetite")).alias("odds"),
        )
        .repartition(CUSTOMER_KEY)
        .groupBy(CUSTOMER_KEY, "product_id")
        .agg(F.max("odds").alias("odds"))
    )
    top_products = top_per_group(
        scored, [CUSTOMER_KEY], [F.desc("odds"), "product_id"], count
    )
    return top_products.select(CUSTOMER_KEY, "place", "product_id")


def fit_prior(preferences: DataFrame) -> float:
    """Select the prior maximizing the likelihood of recent categories given earlier purchases."""
    earlier_count = F.col("products") - F.col("recent_products")
    customers = preferences.groupBy(CUSTOMER_KEY).agg(
        F.sum(earlier_count).alias("all_earlier")
    )
    existing_customers = customers.filter(F.col("all_earlier") > 0)
    validation = join_lookup(
        preferences.filter(F.col("recent_products") > 0),
        existing_customers,
        CUSTOMER_KEY,
        "inner",
    )

    def log_likelihood(prior: float) -> Column:
        probability = (earlier_count + prior * F.col("market_share")) / (
            F.col("all_earlier") + prior
        )
        return F.round(
            F.coalesce(F.sum(F.col("recent_products") * F.log(probability)), F.lit(0)),
            6,
        )

    log_likelihoods = list(validation.agg(*map(log_likelihood, PRIORS)).first())
    return PRIORS[log_likelihoods.index(max(log_likelihoods))]


def _explode_category_and_global() -> Column:
    """Explode each row into two: one for its category's ranking and one for the global ranking."""
    category_key = F.struct(F.lit(False).alias("is_market"), F.col("category_en"))
    global_key = F.struct(
        F.lit(True).alias("is_market"), F.lit(None).alias("category_en")
    )
    return F.inline(F.array(category_key, global_key))
