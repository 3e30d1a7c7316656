"""Seller comparisons that account for competitors, expected freight and product mix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.operators.components import component_roots
from marketgauge.operators.joins import join_lookup
from marketgauge.operators.least_squares import fit_linear, compute_moments
from marketgauge.plans.core import Core
from marketgauge.plans.marts import build_sales
from marketgauge.sources.scratch import stage

# The freight index is not meaningful when the expected freight is this close to zero.
MIN_EXPECTED_FREIGHT = 0.01


def seller_competition_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group sellers into connected components by shared products, keyed by the minimum seller id.

    A seller without shared products has a price index that compares them only with themselves.
    Linking each seller to a product's first seller gives the same components as linking all pairs.
    """
    items = Core(spark, source_dir).items
    offers = stage(items.select("seller_id", "product_id").distinct(), "offers")
    products = offers.groupBy("product_id").agg(
        F.min("seller_id").alias("first_seller"), F.count("*").alias("sellers")
    )
    edges = (
        join_lookup(offers, products, "product_id")
        .groupBy("seller_id", "first_seller")
        .agg(
            F.count("*").alias("products"),
            F.count_if(F.col("sellers") > 1).alias("shared"),
        )
    )
    edges = stage(edges, "rivalries")
    roots = component_roots(edges.select("seller_id", "first_seller")).toDF(
        "seller_id", "root"
    )

    # Attribute each product to its first seller so that it is counted once per group.
    is_first_seller = F.col("seller_id") == F.col("first_seller")
    sellers = edges.groupBy("seller_id").agg(
        F.sum("shared").alias("shared_products"),
        F.sum(F.when(is_first_seller, F.col("products"))).alias("credited"),
    )
    members = sellers.join(roots, "seller_id", "left")
    members = members.withColumn("group_id", F.coalesce("root", "seller_id"))
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_sellers"), F.sum("credited").alias("group_products")
    )
    return join_lookup(members, groups, "group_id").select(
        "seller_id", "group_id", "group_sellers", "group_products", "shared_products"
    )


def fair_freight_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each seller's freight with the freight expected from weight, volume and distance.

    Expected freight is a least-squares fit over all units. An index above 1 means that the seller
    charges more than expected.
    """
    features = ["weight_g", "volume_cm3", "distance_km"]
    units = build_sales(
        Core(spark, source_dir), "seller_id", "freight_value", *features
    ).dropna()
    freight = F.col("freight_value").cast("double").alias("freight")
    units = stage(units.select("seller_id", freight, *features), "units")
    fit = fit_linear(
        compute_moments(units, [*features, "freight"]), features, "freight"
    )
    sellers = units.groupBy("seller_id").agg(
        F.count("*").alias("units"),
        F.avg("freight").alias("avg_freight"),
        F.avg(fit.prediction()).alias("avg_expected_freight"),
    )
    expected = F.col("avg_expected_freight")
    freight_index = F.when(
        expected > MIN_EXPECTED_FREIGHT, F.col("avg_freight") / expected
    )
    return sellers.withColumn("freight_index", freight_index)
