"""Exact top-k inner product search using vector-approximation files (VA-files).

Based on Weber et al., "A Quantitative Analysis and Performance Study for Similarity-Search Methods
in High-Dimensional Spaces", VLDB 1998. Each dimension is quantized into equal-frequency cells, and
a vector's cell indices bound its score against any query. A scan of the cells prunes most vectors;
the remaining candidates are scored in descending order of upper bound until the top k are final.

Vectors and queries are both partitioned into blocks of bounded size. Each task searches one vector
block for one query block, so neither side is broadcast or collected.
"""

import io
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from marketgauge.llm.arrays import lengths_to_run_ids, concat_ranges
from marketgauge.sources.scratch import stage

CELL_BITS = 4
BLOCK_COMPONENTS = 2**20
# Number of query-vector pairs whose bounds are held in memory at once.
SCAN_PAIRS = 2**19
# Bounds are widened by this fraction of the largest possible score to cover floating-point error.
ROUNDING = 2.0**-36


class ApproximationFile(NamedTuple):
    """A VA-file for one block of vectors: cell indices, per-cell value ranges and exact values."""

    ids: np.ndarray
    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    exact: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, bits: int
    ) -> "ApproximationFile":
        """Quantize each dimension into ``2 ** bits`` cells."""
        sorted_values = np.sort(vectors, axis=0).T
        num_cells = 2**bits
        lows = sorted_values[:, np.arange(num_cells) * len(ids) // num_cells]
        cells = np.empty(vectors.shape, np.uint8)
        highs = np.empty_like(lows)
        for dim, values in enumerate(sorted_values):
            cells[:, dim] = lows[dim].searchsorted(vectors[:, dim], "right") - 1
            highs[dim] = values[
                np.append(values.searchsorted(lows[dim, 1:]), len(ids)) - 1
            ]
        return cls(ids, cells, lows, highs, vectors)

    def scan(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield lower and upper bounds on every score for each query, using only the cells."""
        dims = np.arange(self.cells.shape[1])
        lows, highs = (
            bounds[dims, self.cells].astype(float) for bounds in (self.lows, self.highs)
        )
        midpoints = (lows + highs) / 2
        radii = (highs - lows) / 2 + ROUNDING * np.maximum(np.abs(lows), np.abs(highs))
        batch_size = max(SCAN_PAIRS // len(self.ids), 1)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(float)
            estimates = batch @ midpoints.T
            errors = np.abs(batch) @ radii.T
            yield from zip(estimates - errors, estimates + errors, strict=True)

    def refine(
        self, query: np.ndarray, candidates: np.ndarray, upper: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores, scoring ``candidates`` by descending upper bound."""
        candidates = candidates[np.argsort(-upper[candidates])]
        ids = scores = np.empty(0, np.int64)
        offset = 0
        while offset < len(candidates) and (
            offset < k or upper[candidates[offset]] >= scores[-1]
        ):
            batch = candidates[offset : 2 * offset + 4 * k]
            ids = np.append(ids, self.ids[batch])
            scores = np.append(scores, _inner_products(self.exact[batch], query))
            top_k = np.lexsort((ids, ~scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            offset = offset + len(batch)
        return ids, scores

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` vectors in this block, excluding those with its own id."""
        num_dims = self.cells.shape[1]
        queries = np.pad(queries, [(0, 0), (0, num_dims)])[:, :num_dims].astype(
            np.int64
        )
        results = []
        for query_id, query, (lower, upper) in zip(
            query_ids, queries, self.scan(queries), strict=True
        ):
            not_self = self.ids != query_id
            lower = lower[not_self]
            threshold = np.partition(lower, -k)[-k] if len(lower) >= k else -np.inf
            results.append(
                self.refine(
                    query, np.flatnonzero(not_self & (upper >= threshold)), upper, k
                )
            )
        ids, scores = zip(*results, strict=True)
        return pa.record_batch(
            {
                "query_id": np.repeat(query_ids, [len(top_ids) for top_ids in ids]),
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )


def quantize_embedding(embedding: Column, scale: int) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``; null if any is null or non-finite."""
    all_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    return F.when(
        all_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def build_index(
    vectors: DataFrame,
    *,
    bits: int = CELL_BITS,
    block_components: int = BLOCK_COMPONENTS
) -> DataFrame:
    """Stage one approximation ``file`` per ``block`` of integer ``vec_id`` and ``vector`` rows.

    Rows with a null id, vector or component are dropped. Other columns are ignored.
    """
    if not 1 <= bits <= 8:
        raise ValueError("A cell number has from 1 to 8 bits")

    def build_block(key: tuple, table: pa.Table) -> pa.Table:
        va_file = ApproximationFile.build(*_as_matrix(table), bits)
        return pa.table({"block": [key[0]], "file": [_serialize_arrays(*va_file)]})

    blocks, _ = _group_into_blocks(vectors, "vec_id", block_components)
    return stage(
        blocks.applyInArrow(build_block, "block long, file binary"),
        "approximation-files",
    )


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    block_components: int = BLOCK_COMPONENTS
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has ``query_id`` and ``vector``; rows with a null in either are dropped. A query
    never matches its own id and gets fewer than ``k`` rows if there are fewer vectors. Ties are
    broken by ascending ``vec_id``. Duplicate vectors are separate matches, and queries with the
    same id share one result list. Shorter vectors are zero-padded. A score that overflows 64 bits
    raises an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def serialize_queries(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "query_block": [key[0]],
                "queries": [_serialize_arrays(*_as_matrix(table))],
            }
        )

    def search_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_bytes, query_bytes in zip(
                batch["file"], batch["queries"], strict=True
            ):
                yield ApproximationFile(*_deserialize_arrays(file_bytes)).search(
                    *_deserialize_arrays(query_bytes), k
                )

    blocks, num_query_blocks = _group_into_blocks(queries, "query_id", block_components)
    serialized_queries = blocks.applyInArrow(
        serialize_queries, "query_block long, queries binary"
    )
    last_block = index.agg(F.max("block")).first()[0] or 0
    block_pairs = index.withColumn(
        "query_block", _explode_range(num_query_blocks - 1)
    ).join(
        serialized_queries.withColumn("block", _explode_range(last_block)).hint(
            "merge"
        ),
        ["block", "query_block"],
    )
    matches = block_pairs.mapInArrow(
        search_blocks, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _group_into_blocks(
    df: DataFrame, id_column: str, block_components: int
) -> tuple[GroupedData, int]:
    """Return the valid rows grouped into blocks, and the number of blocks."""
    vector = F.col("vector").cast("array<long>")
    valid_rows = df.select(F.col(id_column).cast("long").alias("id"), vector).filter(
        F.isnotnull("id") & F.forall("vector", F.isnotnull)
    )
    # Stage first so rows can be hashed by file and row index, which avoids skew from duplicates.
    staged = stage(valid_rows, "vectors")
    num_components = staged.agg(F.sum(F.size("vector") + 1)).first()[0] or 1
    num_blocks = math.ceil(num_components / block_components)
    block = F.pmod(
        F.xxhash64("_metadata.file_name", "_metadata.row_index"), F.lit(num_blocks)
    )
    return staged.withColumn("block", block).groupBy("block"), num_blocks


def _explode_range(last: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last)))


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and a matrix of the vectors, using the smallest integer dtype that fits."""
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    dtype = np.min_scalar_type(min(values.min(initial=0), ~values.max(initial=0)))
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), dtype)
    matrix[lengths_to_run_ids(lengths), concat_ranges(0, lengths)] = values
    return table["id"].to_numpy(), matrix


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if np.abs(vectors @ query.astype(float)).max() >= 2.0**63:
        raise OverflowError("An inner product does not fit into 64 bits")
    return vectors @ query


def _serialize_arrays(*arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return buffer.getvalue()


def _deserialize_arrays(serialized: pa.BinaryScalar) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(serialized.as_py())).values())
