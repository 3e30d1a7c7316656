"""Convert documents to sets of word shingles, ordered by corpus frequency with the rarest first."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketgauge.llm.arrays import run_starts
from marketgauge.llm.words import WHITESPACE_TRANSLATION, Words, chunks

# A token is a shingle's frequency class, followed by this many bits of its hash.
HASH_BITS = 58
SLICE_COUNTERS = 2**13


class ShingleOrder(NamedTuple):
    """Global shingle ordering: words per shingle and the frequency class of each hash bucket."""

    words: int
    classes: np.ndarray

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as a sorted array of tokens."""
        hashes, offsets = _hash_shingles(texts, self.words)
        classes = self.classes[hashes & (len(self.classes) - 1)].astype(np.int64)
        tokens = (classes - 32) << HASH_BITS | hashes
        sorted_tokens = (
            np.sort(tokens[start:end]) for start, end in pairwise(offsets.tolist())
        )
        return [tokens[run_starts(tokens)] for tokens in sorted_tokens]


def order_by_rarity(
    docs_df: DataFrame, shingle_size: int, counter_bits: int
) -> ShingleOrder:
    """Count shingles in ``2 ** counter_bits`` hash buckets and assign log2 frequency classes.

    Hash collisions overestimate frequencies. The ordering does not affect which sets match, only
    how many candidates need to be verified.
    """
    classes = np.zeros(
        (max(2**counter_bits // SLICE_COUNTERS, 1), SLICE_COUNTERS), np.uint8
    )
    num_buckets = classes.size

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.uint32)
        for chunk in chunks(batches):
            np.add.at(
                counts,
                _hash_shingles(chunk["text"], shingle_size)[0] & (num_buckets - 1),
                np.uint32(1),
            )
        slices = counts.reshape(-1, SLICE_COUNTERS)
        nonempty = np.flatnonzero(slices.any(axis=1))
        packed = [
            part.astype(np.min_scalar_type(part.max())).tobytes()
            for part in slices[nonempty]
        ]
        yield pa.record_batch(
            {"slice": nonempty, "counts": pa.array(packed, pa.binary())}
        )

    def classify_slice(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(SLICE_COUNTERS, np.int64)
        for batch in batches:
            for part in batch["counts"].to_pylist():
                totals += np.frombuffer(part, f"u{len(part) // SLICE_COUNTERS}")
        log_counts = np.frexp(totals)[1].astype(np.uint8)
        yield pa.record_batch({"slice": [key[0]], "classes": [log_counts.tobytes()]})

    partial_counts_df = docs_df.select("text").mapInArrow(
        count_shingles, "slice long, counts binary"
    )
    classes_df = partial_counts_df.groupBy("slice").applyInArrow(
        classify_slice, "slice long, classes binary"
    )
    for slice_id, log_counts in classes_df.collect():
        classes[slice_id] = np.frombuffer(log_counts, np.uint8)
    return ShingleOrder(shingle_size, classes.ravel())


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and their per-text offsets.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    words = Words(texts, WHITESPACE_TRANSLATION)
    is_shingle_start = words.remaining() >= shingle_size
    is_shingle_start[words.offsets[:-1][words.counts > 0]] = True
    starts = np.flatnonzero(is_shingle_start)
    hashes = words.gram_hashes(shingle_size)[starts] >> np.uint64(64 - HASH_BITS)
    return hashes.view(np.int64), np.searchsorted(starts, words.offsets)
