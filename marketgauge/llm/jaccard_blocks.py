"""Partition the Jaccard join into tiles of bounded size and join each tile.

Sets that are likely to be similar form a family, which is split into blocks. Candidate generation
operates on units: either a block or a whole family whose sets are known to be connected. The choice
of families and blocks does not affect the results.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgauge.llm.rows import columns_to_ddl, row_key, filter_by_row_keys
from marketgauge.llm.set_relations import link_sets, prefix_length
from marketgauge.llm.shingles import HASH_BITS, ShingleOrder
from marketgauge.llm.words import chunks
from marketgauge.operators.joins import broadcast_if_small, join_lookup
from marketgauge.sources.scratch import Workspace

MIN_EXTRA_TOKENS = 3
OUTPUT_BATCH_ROWS = 10_000
# Sign bit set on the ids of multi-set blocks and units. Single-set ids are non-negative.
SHARED = -(2**63)
PROFILE_SCHEMA = pa.struct(
    {
        "digest": pa.binary(),
        "size": pa.int64(),
        "family": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "extra": pa.int64(),
    }
)


def build_set_profiles(
    docs: DataFrame, order: ShingleOrder, min_similarity: Fraction
) -> DataFrame:
    """Return each row's ``row_id`` and its set's ``digest``, ``size``, ``family`` and ``prefix``.

    The prefix is ``extra`` tokens longer than needed to guarantee an overlap with every match.
    """

    def build_profile(tokens: np.ndarray) -> tuple:
        digest = blake2b(tokens, digest_size=16).digest()
        base_length = prefix_length(len(tokens), min_similarity)
        if not tokens.size:
            return digest, 0, 0, tokens, 0
        last_class = tokens[base_length - 1] >> HASH_BITS
        # Edits add rare shingles at the front. The first token of the prefix's last frequency class
        # sorts after those, so near-duplicates usually share it.
        family = tokens[tokens.searchsorted(last_class << HASH_BITS)]
        # Skip much more frequent tokens, because their posting lists are long.
        rare_end = tokens.searchsorted((last_class + 2) << HASH_BITS)
        end = min(base_length + MIN_EXTRA_TOKENS + base_length // 16, rare_end)
        return digest, len(tokens), family, tokens[:end], end - base_length

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            rows = pa.array(
                map(build_profile, order.sets(chunk["text"])), PROFILE_SCHEMA
            )
            yield pa.RecordBatch.from_struct_array(rows).append_column(
                "row_key", chunk["row_key"]
            )

    texts = docs.select(row_key(docs).alias("row_key"), "text")
    profile_ddl = (
        "digest binary, size long, family long, prefix array<long>, extra long"
    )
    profiles = texts.mapInArrow(
        profile_batches, f"{profile_ddl}, {columns_to_ddl(texts, 'row_key')}"
    )
    return profiles.withColumn("row_id", F.monotonically_increasing_id())


def assign_blocks(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Add each set's ``block`` and ``unit``, and the number of ``blocks`` in its family."""
    families = (
        sets.groupBy("family", "connected")
        .agg(
            F.count("*").alias("sets"),
            F.ceil(F.sum("size") / block_shingles).alias("blocks"),
        )
        .filter(F.col("sets") > 1)
    )
    bucket = F.pmod(F.xxhash64("digest"), "blocks")
    shared_block = F.xxhash64("family", "connected", bucket).bitwiseOR(SHARED)
    block = F.when(F.isnull("blocks"), F.col("set_id")).otherwise(shared_block)
    unit = F.when(F.col("connected"), F.col("family").bitwiseOR(SHARED)).otherwise(
        block
    )
    with_block_counts = join_lookup(
        sets.drop("blocks"), families.drop("sets"), ["family", "connected"]
    )
    return with_block_counts.withColumns({"block": block, "unit": unit})


def find_candidate_block_pairs(
    profiles: DataFrame, sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return pairs of a ``host`` block and a later ``unit`` that may contain similar sets.

    Their prefixes must share several tokens at early enough positions. Each extra prefix token
    guarantees one more common token for true matches, which prunes sets that share a phrase by
    chance (Wang et al., "Can We Beat the Prefix Filtering?", SIGMOD 2012). A unit appears once in
    each token's posting list, regardless of how many sets it contains.
    """
    units = broadcast_if_small(sets.select(F.col("set_id").alias("row_id"), "unit"))
    numerator, denominator = min_similarity.as_integer_ratio()
    # Maximum size of a matching set, given that at most ``extra`` common tokens precede this one.
    max_match_size = F.expr(
        f"least(size - position + extra, size) * {numerator + denominator} div {numerator} - size"
    )
    postings = (
        profiles.join(units, "row_id")
        .select(
            "unit", "size", "extra", F.posexplode("prefix").alias("position", "token")
        )
        .select("token", "unit", "size", "extra", max_match_size.alias("reach"))
    )
    shared_postings = postings.filter(F.col("unit") < 0).groupBy("token", "unit")
    merged_postings = shared_postings.agg(F.min("size"), F.min("extra"), F.max("reach"))
    postings = postings.filter(F.col("unit") >= 0).union(merged_postings)
    join_condition = F.expr(
        "ours.token = theirs.token AND ours.unit < theirs.unit"
        " AND ours.size <= theirs.reach AND theirs.size <= ours.reach"
    )
    pairs = (
        postings.alias("ours")
        .join(postings.alias("theirs").hint("merge"), join_condition)
        .groupBy(F.col("ours.unit").alias("earlier"), "theirs.unit")
        .agg(
            (F.count("*") > F.min(F.least("ours.extra", "theirs.extra"))).alias(
                "enough"
            )
        )
        .filter("enough")
    )
    connected_blocks = (
        sets.filter("connected")
        .select(F.col("unit").alias("earlier"), "block")
        .distinct()
    )
    host = F.coalesce("block", "earlier").alias("host")
    return join_lookup(pairs, connected_blocks, "earlier").select(host, "unit")


def assign_tiles(
    sets: DataFrame, pairs: DataFrame, block_shingles: int, workspace: Workspace
) -> DataFrame:
    """Assign sets to tiles: a ``host`` block plus a bounded ``part`` of its candidates (guests)."""
    members = sets.select(
        "unit", "block", "connected", "set_id", "row_key", "size", "copies"
    )
    guests = workspace.stage(join_lookup(pairs, members, "unit", "inner"), "guests")
    hosts = members.withColumn("host", F.col("block"))
    unconnected_hosts = hosts.filter("NOT connected").select("host", F.lit(0))
    num_parts = F.greatest(F.ceil(F.sum("size") / block_shingles), F.lit(1))
    tiles = (
        guests.select("host", "size")
        .union(unconnected_hosts)
        .groupBy("host")
        .agg(
            ((F.count("*") > 1) | (F.sum("size") > 0)).alias("has_work"),
            num_parts.alias("parts"),
        )
        .filter("has_work")
    )
    partitioned_guests = join_lookup(guests, tiles, "host").withColumn(
        "part", F.pmod(F.xxhash64("set_id"), "parts")
    )
    replicated_hosts = join_lookup(hosts, tiles, "host", "inner").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    is_guest = (F.col("block") != F.col("host")).alias("is_guest")
    columns = "host", "part", is_guest, "connected", "set_id", "row_key", "copies"
    return workspace.stage(
        partitioned_guests.unionByName(replicated_hosts).select(*columns), "seats"
    )


def join_tiles(
    docs: DataFrame,
    tile_assignments: DataFrame,
    order: ShingleOrder,
    min_similarity: Fraction,
) -> DataFrame:
    """Return the ``set_id``, component ``root`` and ``links`` count of each linked set per tile."""

    def read_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in chunks(batches):
            rows = chunk.drop_columns("text").to_pylist()
            for row, tokens in zip(rows, order.sets(chunk["text"]), strict=True):
                yield row | {"tokens": tokens}

    def join_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows: list[dict] = []
        for (_, part), rows in groupby(
            read_rows(batches), lambda row: (row["host"], row["part"])
        ):
            tile = list(rows)
            num_hosts = sum(not row["is_guest"] for row in tile)
            sets = [row["tokens"] for row in tile]
            copies = [row["copies"] for row in tile]
            # Hosts are replicated to every part; self-join them only in part 0, if unconnected.
            first_probe = num_hosts if part or tile[0]["connected"] else 0
            roots, link_counts = link_sets(
                sets, np.array(copies), num_hosts, first_probe, min_similarity
            )
            output_rows += (
                {"set_id": row["set_id"], "root": tile[root]["set_id"], "links": count}
                for row, root, count in zip(
                    tile, roots.tolist(), link_counts.tolist(), strict=True
                )
                if count
            )
            if len(output_rows) >= OUTPUT_BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(output_rows)
                output_rows = []
        if output_rows:
            yield pa.RecordBatch.from_pylist(output_rows)

    candidate_docs = filter_by_row_keys(docs, tile_assignments, "semi")
    texts = candidate_docs.select(
        row_key(candidate_docs).alias("row_key"), "text"
    ).dropDuplicates(["row_key"])
    return (
        tile_assignments.join(texts, "row_key")
        .drop("row_key")
        .repartition("host", "part")
        .sortWithinPartitions("host", "part", "is_guest")
        .mapInArrow(join_partition, "set_id long, root long, links long")
    )
