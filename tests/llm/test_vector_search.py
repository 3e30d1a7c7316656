import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketgauge.llm.queries import nearest_vectors, read_table
from marketgauge.llm.vector_search import (
    ApproximationFile,
    build_index,
    quantize_embedding,
    search_top_k,
)
from tests.llm.prose import sorted_tuples

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, queries, k):
    def filter_valid_rows(rows):
        return [
            (key, vector)
            for key, vector in rows
            if None not in (key, vector) and None not in vector
        ]

    for current_query_id in {key for key, _ in filter_valid_rows(queries)}:
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector, strict=False)), vec_id)
            for query_id, query in filter_valid_rows(queries)
            if query_id == current_query_id
            for vec_id, vector in filter_valid_rows(vectors)
            if vec_id != current_query_id
        )
        yield from (
            (current_query_id, rank, key, -score)
            for rank, (score, key) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("bits", [1, 4, 8])
def test_exact_scores_are_within_bounds(bits):
    vectors = np.random.default_rng(0).normal(0, 10**6, (200, 8)).astype(np.int64)
    index = ApproximationFile.build(np.arange(200), vectors, bits)
    for query, (lower, upper) in zip(vectors, index.scan(vectors), strict=True):
        assert (lower <= vectors @ query).all() and (vectors @ query <= upper).all()


def test_search_prunes_most_exact_vector_reads():
    class ReadCounter:
        read = 0

        def __getitem__(self, rows):
            self.read += len(rows)
            return vectors[rows]

    vectors = np.random.default_rng(0).integers(-50, 50, (5000, 32))
    counter = ReadCounter()
    index = ApproximationFile.build(np.arange(5000), vectors, 4)._replace(exact=counter)
    index.search(np.arange(20), vectors[:20], 5)
    assert counter.read < 0.05 * 20 * 5000


def test_search_raises_on_int64_score_overflow():
    vectors = np.full((2, 2), 2**40)
    with pytest.raises(OverflowError):
        ApproximationFile.build(np.arange(2), vectors, 4).search(
            np.arange(2), vectors, 1
        )


@pytest.mark.parametrize(("k", "block_components"), [(5, 100), (500, 10**6)])
def test_top_k_matches_brute_force_with_ties_and_edge_cases(
    frame, draw, k, block_components
):
    rows = [(key, [draw.randint(-3, 3) for _ in range(4)]) for key in range(120)]
    rows += [(key, [3, 3, -3, 1]) for key in range(120, 180)]
    rows += [
        (180, None),
        (183, [1, None]),
        (None, [9] * 4),
        (186, []),
        (189, [300] * 7),
        rows[3],
    ]
    queries = [row for row in rows if not (row[0] or 0) % 3]
    vectors_df = frame(rows, VECTORS_SCHEMA).withColumns(
        {"block": F.lit("x"), "id": F.lit("y")}
    )
    index = build_index(vectors_df, bits=2, block_components=block_components)
    queries_df = frame(queries, VECTORS_SCHEMA).toDF("query_id", "vector")
    actual_df = search_top_k(index, queries_df, k, block_components=block_components)
    assert sorted_tuples(actual_df.collect()) == sorted_tuples(
        brute_force_top_k(rows, queries, k)
    )


def test_empty_index_or_queries_return_no_matches(frame):
    non_empty_df = frame([(1, [1])], VECTORS_SCHEMA)
    empty_df = frame([], VECTORS_SCHEMA)
    assert search_top_k(
        build_index(empty_df), non_empty_df.toDF("query_id", "vector"), 3
    ).isEmpty()
    assert search_top_k(
        build_index(non_empty_df), empty_df.toDF("query_id", "vector"), 3
    ).isEmpty()


def test_quantization_floors_values_and_returns_null_for_invalid_embeddings(frame):
    rows = [([0.26, -0.01],), ([math.nan],), ([-math.inf],), ([1.0, None],), (None,)]
    actual = (
        frame(rows, "e array<float>")
        .select(quantize_embedding(F.col("e"), 64))
        .collect()
    )
    assert [vector for (vector,) in actual] == [[16, -1], None, None, None, None]


def test_nearest_vectors_match_brute_force(spark, small_dir):
    rows = (
        read_table(spark, small_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    rows = [(key, [math.floor(64 * x) for x in embedding]) for key, embedding in rows]
    expected = brute_force_top_k(rows, [row for row in rows if row[0] % 20 == 0], 20)
    assert sorted_tuples(nearest_vectors(spark, small_dir).collect()) == sorted_tuples(
        expected
    )
