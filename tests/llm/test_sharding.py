import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketgauge.llm.queries import document_shards, read_table
from marketgauge.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_shard_tree,
    shard_for_key,
    write_shards,
)
from marketgauge.operators.skew import MIN_HOT_ROWS_SETTING
from tests.llm.prose import sorted_tuples

NUM_KEYS = 40_000


def count_shard_moves(spark, old_tree, new_tree):
    """Count keys per (old shard, new shard) pair, including keys that do not move."""
    grouped = spark.range(NUM_KEYS).groupBy(
        shard_for_key(F.col("id"), old_tree), shard_for_key(F.col("id"), new_tree)
    )
    return {(old, new): count for old, new, count in grouped.count().collect()}


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_key_distribution_matches_shard_weights(spark):
    tree = [Shard("eu", "a", 7, 1), Shard("eu", "a", 3, 3), Shard("eu", "b", 5, 2)]
    tree += [
        Shard("us", "a", 0, 4),
        Shard("us", "b", 9, 0),
        Shard("eu", "b", 1, 5, vacant=True),
    ]
    key_fractions = {
        old: count / NUM_KEYS
        for (old, _), count in count_shard_moves(spark, tree, tree).items()
    }
    assert key_fractions == pytest.approx({7: 0.1, 3: 0.3, 5: 0.2, 0: 0.4}, abs=0.01)


def test_keys_move_only_to_subtree_with_increased_weight(spark):
    old_tree = build_uniform_shard_tree(24)
    new_tree = [
        shard._replace(weight=3) if shard.number == 5 else shard for shard in old_tree
    ]
    moves = [
        (old_tree[old], old_tree[new])
        for old, new in count_shard_moves(spark, old_tree, new_tree)
        if old != new
    ]
    assert moves
    for old, new in moves:
        divergence_depth = next(
            depth for depth in (1, 2, 3) if old[:depth] != new[:depth]
        )
        assert new[:divergence_depth] == old_tree[5][:divergence_depth]


@pytest.mark.parametrize("count", [1, 7, 16, 17, 20])
def test_adding_shard_moves_proportional_share_only_to_new_shard(spark, count):
    move_counts = count_shard_moves(
        spark, build_uniform_shard_tree(count), build_uniform_shard_tree(count + 1)
    )
    assert {new for old, new in move_counts if old != new} == {count}
    num_moved = sum(move_counts[old, count] for old in range(count))
    assert num_moved / NUM_KEYS == pytest.approx(1 / (count + 1), abs=0.005)


@pytest.mark.parametrize(
    "tree", [[], [Shard("r", "k", 0, -1)], build_uniform_shard_tree(2) * 2]
)
def test_rejects_invalid_shard_tree(spark, tree):
    with pytest.raises(ValueError, match="must"):
        shard_for_key(F.lit(1), tree)


def test_slots_are_contiguous_with_hot_null_and_duplicate_keys(documents, configure):
    configure({MIN_HOT_ROWS_SETTING: "50"})
    rows = (
        [(doc_id, "x") for doc_id in range(300)]
        + [(None, None)] * 200
        + [(1, "y" * 10**6), (1, "")]
    )
    docs_df = documents(rows).withColumns({"shard": F.lit("old"), "slot": F.lit("old")})
    assigned_df = assign_shards(docs_df, build_uniform_shard_tree(5))
    assert assigned_df.columns == docs_df.columns
    actual = assigned_df.collect()
    assert sorted_tuples((row.doc_id, row.text) for row in actual) == sorted_tuples(
        rows
    )
    assert len({(row.doc_id, row.shard) for row in actual}) == 301
    assert_contiguous_slots(actual)


def test_assignments_are_independent_of_input_partitioning(spark):
    single_partition_df, multi_partition_df = (
        spark.range(0, 500, 1, num_partitions).toDF("doc_id")
        for num_partitions in (1, 7)
    )
    results = [
        sorted_tuples(assign_shards(df, build_uniform_shard_tree(4)).collect())
        for df in (single_partition_df, multi_partition_df)
    ]
    assert results[0] == results[1]


def test_shards_round_trip_through_parquet(spark, documents, tmp_path):
    assigned_df = assign_shards(
        documents([(doc_id, str(doc_id)) for doc_id in range(90)]),
        build_uniform_shard_tree(3),
    )
    write_shards(assigned_df, str(tmp_path / "shards"), rows_per_file=20)
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted_tuples(
        stored_df.select(assigned_df.columns).collect()
    ) == sorted_tuples(assigned_df.collect())
    assert max(Counter(stored_df.select(F.input_file_name()).collect()).values()) == 20


def test_empty_input_returns_no_rows(documents):
    assert assign_shards(documents([]), build_uniform_shard_tree(3)).isEmpty()


def test_corpus_uses_all_shards_and_rebalances_only_to_new_shard(spark, small_dir):
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    actual = document_shards(spark, small_dir).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in actual} == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.shard for row in actual} == set(range(16))
    assert all(row.grown_shard in (row.shard, 16) for row in actual)
    assert_contiguous_slots(actual)
