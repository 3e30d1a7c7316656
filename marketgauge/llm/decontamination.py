"""Detect overlap between training documents and benchmark items using winnowing.

In each window of a text, the word k-gram with the minimum hash is selected as a fingerprint
(Schleimer et al., "Winnowing", SIGMOD 2003). Texts that share a window select the same fingerprint,
so a join on fingerprints finds every shared window. Each fingerprint stores its surrounding words,
which are used to extend a match in both directions until the texts differ.

The corpus is scanned once and no text is shuffled. A size-capped Bloom filter drops nearly all
non-matching fingerprints map-side, and the join removes the remaining false positives.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.llm.arrays import list_array, concat_ranges
from marketgauge.llm.rows import columns_to_ddl, row_key, filter_by_row_keys
from marketgauge.llm.words import PUNCTUATION_TRANSLATION, Words, chunks
from marketgauge.operators.joins import join_lookup
from marketgauge.sources.scratch import stage

WINDOW_WORDS = 10
GRAM_WORDS = 7

# ``before`` holds the preceding words in reverse; ``onward`` starts at the fingerprint's first word.
FINGERPRINT_SCHEMA = (
    "hash long, window int, position long, before array<long>, onward array<long>"
)
# The Bloom filter is capped at 32 MB. Each hash sets four bits in one cell, selected by the
# 6-bit fields of the hash at these offsets.
MAX_FILTER_CELLS = 2**22
FILTER_SHIFTS = (24, 30, 36, 42)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each document.

    Text is split into words on non-alphanumeric ASCII characters, with A-Z lower-cased. A window is
    any ``window`` consecutive words of a benchmark item, or the whole item if it is shorter. A
    document word matches if it is part of an occurrence of a window. ``spans`` holds the ``start``
    and exclusive ``end`` of each run of matched words, and ``item_ids`` is sorted.

    Null or empty text has no words and matches nothing. Each row of ``docs`` produces one output
    row, even with a null or duplicate id. ``item_ids`` is deduplicated; items with a null
    ``item_id`` still match words but are not listed. Other columns are ignored.
    """
    word_counts_df, matches_df = _scan(docs, benchmark, window, gram)
    positions = F.coalesce("words", F.array())
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    spans = F.zip_with(
        starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )
    return join_lookup(word_counts_df, matches_df, "row_key").select(
        "row_key.doc_id",
        "n_words",
        F.size(positions).cast("long").alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Return the rows of ``docs`` with no ``find_contamination`` matches, keeping all columns."""
    _, matches_df = _scan(docs, benchmark, window, gram)
    return filter_by_row_keys(
        docs, stage(matches_df.select("row_key"), "contaminated"), "anti"
    )


def winnow(
    gram_hashes: np.ndarray, is_window_start: np.ndarray, width: int
) -> np.ndarray:
    """Return the indices of the minima in each window of ``width`` hashes with a flagged start."""
    n_windows = max(len(gram_hashes) - width + 1, 0)
    shifted = [gram_hashes[offset : offset + n_windows] for offset in range(width)]
    min_hashes = shifted[0].copy()
    for hashes in shifted[1:]:
        np.minimum(min_hashes, hashes, out=min_hashes)
    is_selected = np.zeros(len(gram_hashes), bool)
    for offset, hashes in enumerate(shifted):
        is_selected[offset : offset + n_windows] |= is_window_start[:n_windows] & (
            hashes == min_hashes
        )
    return np.flatnonzero(is_selected)


def _scan(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return every row's word count, and the sorted word positions and item ids of matched rows."""
    if min(window, gram) < 1:
        raise ValueError("Windows and grams need at least one word")
    items_df = stage(_item_fingerprints(benchmark, window, gram), "item-fingerprints")
    scanned_df = stage(
        _document_fingerprints(docs, items_df, window, gram), "fingerprints"
    )

    probe_df = scanned_df.select("row_key", F.inline("fingerprints"))
    n_before = _common_prefix_length("before", "item_before")
    n_onward = _common_prefix_length("onward", "item_onward")
    extended_df = probe_df.join(items_df, ["hash", "window"]).withColumns(
        {"start": F.col("position") - n_before, "end": F.col("position") + n_onward}
    )
    spans = F.collect_set(F.struct("start", "end"))
    positions = F.flatten(
        F.transform(spans, lambda span: F.sequence(span.start, span.end - 1))
    )
    matches_df = (
        extended_df.filter(F.col("end") - F.col("start") >= F.col("window"))
        .groupBy("row_key")
        .agg(
            F.sort_array(F.array_distinct(positions)).alias("words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return scanned_df.drop("fingerprints"), matches_df


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = F.zip_with(left_col, right_col, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _item_fingerprints(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = Words(chunk["text"], PUNCTUATION_TRANSLATION)
            window_sizes = np.minimum(words.counts, window)
            for size in np.unique(window_sizes[window_sizes > 0]).tolist():
                row_indices, fingerprints = _fingerprints(words, size, gram)
                fingerprints = fingerprints.append_column(
                    "item_id", chunk["item_id"].take(row_indices)
                )
                yield fingerprints.filter(window_sizes[row_indices] == size)

    schema = f"{FINGERPRINT_SCHEMA}, {columns_to_ddl(benchmark, 'item_id')}"
    fingerprints_df = benchmark.select("item_id", "text").mapInArrow(
        fingerprint_batches, schema
    )
    renamed_df = fingerprints_df.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    return renamed_df.drop("position").distinct()


def _document_fingerprints(
    docs: DataFrame, items_df: DataFrame, window: int, gram: int
) -> DataFrame:
    # Short benchmark items use smaller windows, so documents are winnowed at those sizes too.
    window_sizes = {
        window,
        *(size for (size,) in items_df.select("window").distinct().collect()),
    }
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(items_df))

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = Words(chunk["text"], PUNCTUATION_TRANSLATION)
            results = [
                _fingerprints(words, size, gram, bloom.value) for size in window_sizes
            ]
            row_indices = np.concatenate([indices for indices, _ in results])
            fingerprints = pa.concat_arrays(
                [batch.to_struct_array() for _, batch in results]
            )
            counts = np.bincount(row_indices, minlength=chunk.num_rows)
            fingerprints_by_row = list_array(
                fingerprints.take(np.argsort(row_indices)), counts
            )
            yield pa.record_batch(
                {
                    "row_key": chunk["row_key"],
                    "n_words": words.counts,
                    "fingerprints": fingerprints_by_row,
                }
            )

    texts_df = docs.select(row_key(docs).alias("row_key"), "text")
    schema = f"{columns_to_ddl(texts_df, 'row_key')}, n_words long, fingerprints array<struct<{FINGERPRINT_SCHEMA}>>"
    return texts_df.mapInArrow(fingerprint_batches, schema)


def _fingerprints(
    words: Words, window: int, gram: int, bloom: np.ndarray | None = None
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return source row indices and fingerprints, after applying the optional Bloom filter."""
    gram = min(gram, window)
    gram_hashes = words.gram_hashes(gram).view(np.int64)
    remaining = words.remaining()
    indices = winnow(gram_hashes, remaining >= window, window - gram + 1)
    if bloom is not None:
        indices = indices[_probe_bloom_filter(bloom, gram_hashes[indices])]
    row_indices = np.searchsorted(words.offsets, indices, "right") - 1
    positions = indices - words.offsets[row_indices]
    word_hashes = words.hashes.view(np.int64)
    n_before = np.minimum(positions, window - gram)
    n_onward = np.minimum(remaining[indices], window)
    return row_indices, pa.record_batch(
        {
            "hash": gram_hashes[indices],
            "window": np.full(len(indices), window, np.int32),
            "position": positions,
            "before": list_array(
                word_hashes[np.repeat(indices, n_before) - concat_ranges(1, n_before)],
                n_before,
            ),
            "onward": list_array(
                word_hashes[concat_ranges(indices, n_onward)], n_onward
            ),
        }
    )


def _build_bloom_filter(items_df: DataFrame) -> np.ndarray:
    cells = np.zeros(
        min(1 << (4 * items_df.count()).bit_length(), MAX_FILTER_CELLS), np.int64
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in FILTER_SHIFTS
    )
    by_cell = items_df.groupBy(F.col("hash").bitwiseAND(len(cells) - 1))
    indices, values = by_cell.agg(F.bit_or(F.expr(bitmask_sql))).toArrow().columns
    cells[indices.to_numpy()] = values.to_numpy()
    return cells


def _probe_bloom_filter(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes whose bits are all set in the Bloom filter."""
    cell_values = cells[hashes & (len(cells) - 1)]
    indices = np.flatnonzero(cell_values)
    for shift in FILTER_SHIFTS:
        indices = indices[
            (cell_values[indices] >> (hashes[indices] >> shift & 63)) & 1 == 1
        ]
    return indices
