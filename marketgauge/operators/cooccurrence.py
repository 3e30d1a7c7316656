"""Exact co-occurrence counts for item pairs that meet a minimum support.

Candidates are pruned by prefix filtering (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for
Similarity Joins in Data Cleaning", ICDE 2006). Two items that share ``n`` baskets still share one
after each item's ``n - 1`` largest baskets are deferred. The largest baskets therefore generate no
candidates, and are only probed for the pairs generated by other baskets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgauge.operators.joins import join_lookup
from marketgauge.operators.top_lists import top_per_group
from marketgauge.sources.scratch import stage

LARGE_BASKET_THRESHOLD = 128


def frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    size_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find the pairs ``item_a < item_b`` that co-occur in at least ``min_support`` baskets.

    ``basket_items`` is a materialised table of distinct ``basket`` and ``item`` values. Returns the
    pairs with ``baskets_both``, ``baskets_a`` and ``baskets_b``. Baskets larger than
    ``size_threshold`` are deferred or split across tasks; the threshold never changes the result.
    """
    supports = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    supports = supports.filter(F.col("baskets") >= min_support)
    sizes = (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    eligible = join_lookup(
        join_lookup(basket_items, sizes, "basket", "inner"), supports, "item", "inner"
    )
    eligible = stage(eligible, "pairable")

    large_basket_items = eligible.filter(F.col("size") > size_threshold)
    largest = top_per_group(
        large_basket_items, ["item"], [F.desc("size"), "basket"], min_support - 1
    )
    deferred = stage(largest.select("basket", "item"), "set-aside")
    candidates = _count_pairs(
        eligible.join(deferred, ["basket", "item"], "left_anti"), size_threshold
    )
    return _add_deferred_basket_counts(
        candidates, deferred, large_basket_items, min_support
    )


def _count_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Count co-occurrences with a self-join, salting large baskets to spread them across tasks."""
    block_counts = (
        basket_items.filter(F.col("size") > block_size)
        .groupBy("basket")
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
    )
    basket_items = join_lookup(basket_items, block_counts, "basket").fillna(1, "blocks")

    def with_suffix(suffix: str) -> DataFrame:
        return basket_items.withColumnsRenamed(
            {"item": f"item{suffix}", "baskets": f"baskets{suffix}"}
        )

    left = with_suffix("_a").withColumn(
        "block", F.pmod(F.xxhash64("item_a"), F.col("blocks"))
    )
    right = with_suffix("_b").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return (
        left.join(right, ["basket", "block"])
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b", "baskets_a", "baskets_b")
        .agg(F.count("*").alias("counted"))
    )


def _add_deferred_basket_counts(
    candidates: DataFrame,
    deferred: DataFrame,
    large_basket_items: DataFrame,
    min_support: int,
) -> DataFrame:
    """Add the deferred baskets containing both items to each pair's count and filter by support."""
    pair_cols = candidates.columns
    deferred_by_item = deferred.groupBy("item").agg(
        F.collect_list("basket").alias("aside")
    )
    for suffix in ("_a", "_b"):
        lookup_df = deferred_by_item.toDF(f"item{suffix}", f"aside{suffix}")
        candidates = join_lookup(candidates, lookup_df, f"item{suffix}")
    deferred_a, deferred_b = (
        F.coalesce(name, F.array()) for name in ("aside_a", "aside_b")
    )
    baskets_to_probe = F.array_union(deferred_a, deferred_b)
    other_item = F.when(F.array_contains(deferred_a, F.col("basket")), F.col("item_b"))
    probes = (
        candidates.filter(F.col("counted") + F.size(baskets_to_probe) >= min_support)
        .withColumn("basket", F.explode_outer(baskets_to_probe))
        .select(
            *pair_cols, "basket", other_item.otherwise(F.col("item_a")).alias("item")
        )
    )
    return (
        join_lookup(
            probes,
            large_basket_items.select("basket", "item", "size"),
            ["basket", "item"],
        )
        .groupBy(*pair_cols)
        .agg((F.col("counted") + F.count("size")).alias("baskets_both"))
        .filter(F.col("baskets_both") >= min_support)
        .select("item_a", "item_b", "baskets_both", "baskets_a", "baskets_b")
    )
