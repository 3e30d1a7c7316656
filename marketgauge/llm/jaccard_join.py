"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Group likely similar sets into blocks of bounded size, and use prefix filtering to find candidate
   block pairs.
3. Build tiles, each with one block (the hosts) and a bounded subset of its candidates (the guests).
   Each tile is joined by set-relation skipping and emits counts and a spanning forest, not pairs.
4. Compute the groups as the connected components of those forests.

Text is shuffled only for documents that have a candidate. A very large family of near-duplicates is
first joined against just a few of its sets. Sets connected by that pass need no further comparisons
with each other, so their cost scales linearly.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgauge.llm.jaccard_blocks import (
    find_candidate_block_pairs,
    assign_blocks,
    join_tiles,
    assign_tiles,
    build_set_profiles,
)
from marketgauge.llm.rows import filter_by_row_keys
from marketgauge.llm.shingles import order_by_rarity
from marketgauge.operators.components import component_roots
from marketgauge.operators.joins import join_lookup
from marketgauge.sources.scratch import Workspace, stage

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A block's index takes about 100 bytes per shingle.
BLOCK_SHINGLES = 2**18
COUNTER_BITS = 22
# Up to this many blocks per family, pairwise comparison is cheaper than an extra pass.
MAX_PAIRED_BLOCKS = 8


def similarity_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = False,
    block_shingles: int = BLOCK_SHINGLES,
    counter_bits: int = COUNTER_BITS,
) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity.

    Returns each document's ``doc_id``, ``n_shingles``, ``component_id``, ``group_size`` and
    ``is_first``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's set contains its
    distinct n-grams of ``shingle_words`` words, or a single shingle if it has fewer words. Two
    documents are linked if their Jaccard similarity is at least ``threshold``. ``component_id`` is
    the smallest id in the connected component, and ``is_first`` flags the document with that id.

    Texts that are null or have no words are never linked. Every row is treated as a document, so
    duplicate rows link to each other and share the same ``is_first`` and output ``row_key``. Null
    ids sort last. Other columns are ignored.

    ``count_links`` adds each document's ``n_links``. Pairwise comparison is then skipped only for
    near-duplicates close enough that all are guaranteed to link; the rest take quadratic time.

    Increase ``counter_bits`` with the corpus size, as far as task memory allows at four bytes per
    counter. The counters distinguish common passages from rare ones, which improves performance
    without affecting the results.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be in (0, 1], and a shingle needs at least one word"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    order = order_by_rarity(docs, shingle_words, counter_bits)

    def build_forests(
        sets: DataFrame, pairs: DataFrame, min_similarity: Fraction
    ) -> DataFrame:
        tile_assignments = assign_tiles(sets, pairs, block_shingles, workspace)
        return workspace.stage(
            join_tiles(docs, tile_assignments, order, min_similarity), "forests"
        )

    with Workspace(docs.sparkSession) as workspace:
        profiles = workspace.stage(
            build_set_profiles(docs, order, min_similarity), "profiles"
        )
        sets = workspace.stage(_distinct_sets(profiles), "sets")
        sets = workspace.stage(assign_blocks(sets, block_shingles), "sets")
        large_family_sets = sets.filter(F.col("blocks") > MAX_PAIRED_BLOCKS)
        if not large_family_sets.isEmpty():
            if count_links:
                # Triangle inequality: sets within half the max Jaccard distance of a pivot all link.
                forests = build_forests(
                    *_pair_with_pivot_set(large_family_sets), (1 + min_similarity) / 2
                )
            else:
                forests = build_forests(
                    large_family_sets,
                    _pair_with_first_block(large_family_sets),
                    min_similarity,
                )
            sets = workspace.stage(
                assign_blocks(_merge_connected_families(sets, forests), block_shingles),
                "sets",
            )
        forests = build_forests(
            sets,
            find_candidate_block_pairs(profiles, sets, min_similarity),
            min_similarity,
        )
        groups = _assign_groups(profiles, sets, forests, workspace)
        return stage(
            groups if count_links else groups.drop("n_links"), "similarity-groups"
        )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep the row with the smallest id in each of the ``similarity_groups``, with all its columns.

    Exact duplicate rows are also deduplicated. Documents without words are ungrouped and all kept.
    """
    grouped_docs = similarity_groups(docs, **options).filter(F.col("group_size") > 1)
    key_counts = grouped_docs.groupBy("row_key", "is_first").count()
    duplicate_keys = stage(
        key_counts.filter(~F.col("is_first") | (F.col("count") > 1)), "duplicates"
    )
    retained_docs = filter_by_row_keys(docs, duplicate_keys, "anti")
    repeated_first_keys = duplicate_keys.filter("is_first")
    if repeated_first_keys.isEmpty():
        return retained_docs
    return retained_docs.union(
        filter_by_row_keys(docs, repeated_first_keys, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _distinct_sets(profiles: DataFrame) -> DataFrame:
    """Return each non-empty set with its ``copies`` count and first row's ``row_key`` and id."""
    first_row = F.min(F.struct(F.isnull("row_key.doc_id"), "row_key", "row_id"))
    by_set = profiles.filter(F.col("size") > 0).groupBy("digest", "size", "family")
    return by_set.agg(
        F.count("*").alias("copies"),
        first_row["row_key"].alias("row_key"),
        first_row["row_id"].alias("set_id"),
        F.lit(False).alias("connected"),
    )


def _pair_with_pivot_set(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return singleton blocks and their pairs, with each family's most frequent set as the host."""
    singletons = sets.withColumns({"block": F.col("set_id"), "unit": F.col("set_id")})
    pivot_id = F.max_by("set_id", F.struct("copies", "digest")).alias("host")
    pairs = join_lookup(singletons, sets.groupBy("family").agg(pivot_id), "family")
    return singletons, pairs.filter("host != unit").select("host", "unit")


def _pair_with_first_block(sets: DataFrame) -> DataFrame:
    """Pair each family's first block, as the host, with every other block in the family."""
    blocks = sets.select("family", "unit").distinct()
    hosts = blocks.groupBy("family").agg(F.min("unit").alias("host"))
    return (
        join_lookup(blocks, hosts, "family")
        .filter("host != unit")
        .select("host", "unit")
    )


def _merge_connected_families(sets: DataFrame, forests: DataFrame) -> DataFrame:
    """Turn each component of the forests into a ``connected`` family, keyed by its root set id."""
    linked_sets = component_roots(forests.select("set_id", "root")).toDF(
        "set_id", "root"
    )
    roots = linked_sets.union(
        linked_sets.select("root").distinct().select("root", "root")
    )
    updated_columns = {
        "family": F.coalesce("root", "family"),
        "connected": F.isnotnull("root"),
    }
    return sets.join(roots, "set_id", "left").withColumns(updated_columns).drop("root")


def _assign_groups(
    profiles: DataFrame, sets: DataFrame, forests: DataFrame, workspace: Workspace
) -> DataFrame:
    connected_sets = sets.filter("connected")
    family_sizes = connected_sets.groupBy("family").agg(F.sum("copies").alias("total"))
    intra_family_links = join_lookup(connected_sets, family_sizes, "family").selectExpr(
        "set_id", "family", "total - copies"
    )
    edges = forests.select("set_id", "root").union(
        connected_sets.select("set_id", "family")
    )
    link_counts = (
        forests.union(intra_family_links)
        .groupBy("set_id")
        .agg(F.sum("links").alias("links"))
    )
    sets_with_roots = (
        sets.join(component_roots(edges).toDF("set_id", "root"), "set_id", "left")
        .join(link_counts, "set_id", "left")
        .select(
            "digest",
            "row_key",
            "copies",
            F.coalesce("root", "set_id").alias("root"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    sets_with_roots = workspace.stage(sets_with_roots, "rooted")
    groups = sets_with_roots.groupBy("root").agg(
        F.min(F.struct(F.isnull("row_key.doc_id"), "row_key"))["row_key"].alias(
            "first"
        ),
        F.sum("copies").alias("group_size"),
    )
    first_key = F.coalesce("first", "row_key")
    return join_lookup(
        profiles, join_lookup(sets_with_roots.drop("row_key"), groups, "root"), "digest"
    ).select(
        "row_key.doc_id",
        F.col("size").alias("n_shingles"),
        first_key["doc_id"].alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (first_key == F.col("row_key")).alias("is_first"),
        "row_key",
    )
