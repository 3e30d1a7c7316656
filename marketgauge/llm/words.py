"""Vectorized tokenization and hashing of text batches, without a Python object per word.

Words and n-grams are compared by 64-bit hashes, so a collision occurs about once in 10^19
comparisons.
"""

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketgauge.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Sized so that a chunk's intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 2**19
# Per-row overhead in bytes, which caps the row count of a chunk of empty texts.
ROW_BYTES = 32
SPACE = 0x20
BYTE_MASKS = np.array([2 ** (8 * length) - 1 for length in range(9)], np.uint64)


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


WHITESPACE_TRANSLATION = _build_translation_table(rb"[\x20\x09-\x0D]")
PUNCTUATION_TRANSLATION = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``size`` bytes (at least one row)."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(lengths + ROW_BYTES)
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1, np.searchsorted(offsets, offsets[start] + size, "right") - 1
            )
            yield batch.slice(start, end - start)
            start = end


def make_text_udf(
    func: Callable[[pa.Array], np.ndarray | pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on one chunk of texts at a time."""

    @F.arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        text_chunks = chunks([pa.record_batch({"text": texts})])
        return pa.chunked_array(
            [func(chunk["text"]) for chunk in text_chunks]
        ).combine_chunks()

    return apply


def text_bytes(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 texts, each followed by ``terminator``, and their offsets."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return terminator.join([*encoded, b""]), lengths_to_offsets(
        [len(text) + len(terminator) for text in encoded]
    )


class Words:
    """A tokenized batch of texts, flattened in input order. Null texts have no words."""

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        self.source, self.text_offsets = text_bytes(texts, b"\n")
        normalized = self.source.translate(translation_table) + b" " * 8
        in_word = np.frombuffer(b" " + normalized, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self._eight_bytes_from = np.ndarray(
            len(self.source), "<u8", normalized, strides=(1,)
        )
        self.hashes = self._hash(self.starts, self.lengths)

    def stem_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words over ``length`` bytes, and hashes of that prefix of each."""
        indices = np.flatnonzero(self.lengths > length)
        return indices, mix64(
            ~(self._eight_bytes_from[self.starts[indices]] & BYTE_MASKS[length])
        )

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash the ``size``-word n-gram starting at each word, truncated at the end of its text."""
        positions = concat_ranges(
            self.offsets[:-1] + size * np.arange(len(self.counts)), self.counts
        )
        padded = np.zeros(len(self.hashes) + size * (len(self.counts) + 1), np.uint64)
        padded[positions] = self.hashes
        ngrams = padded[:-size].copy()
        for shift in range(1, size):
            ngrams *= GOLDEN_GAMMA
            ngrams += padded[shift : shift - size]
        return mix64(ngrams[positions])

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.hashes))

    def _hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        heads = self._eight_bytes_from[starts] & BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads) + lengths.view(np.uint64) * GOLDEN_GAMMA
        long_indices = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tails = self._eight_bytes_from[starts[word_indices] + byte_offsets]
        tails &= BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        tails = mix64(mix64(tails) + byte_offsets.view(np.uint64))
        hashes[long_indices] += np.add.reduceat(
            tails, lengths_to_offsets(tail_counts)[:-1]
        )
        return mix64(hashes)
