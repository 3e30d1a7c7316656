"""Pack documents into training sequences by best-fit decreasing, splitting only oversized ones.

``split_into_pieces`` tokenizes, ``pack_pieces`` assigns each piece to a sequence, and
``assemble_sequences`` concatenates the token ids. Packing is global rather than per partition, but
only the length histogram is collected to the driver.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgauge.llm.arrays import lengths_to_offsets, lengths_to_run_ids, concat_ranges
from marketgauge.llm.best_fit import Run, plan_best_fit
from marketgauge.llm.rows import columns_to_ddl, number_rows_by_group
from marketgauge.llm.tokenizing import Encoder, binary_array
from marketgauge.llm.words import chunks

SEQUENCE_LENGTH = 2048
# Each distinct word is looked up once per chunk, so larger chunks need fewer lookups overall.
CHUNK_BYTES = 2**20


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    max_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents into pieces with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as its token ids followed by ``end_id``; null or empty text yields only
    ``end_id``. Documents longer than ``max_length`` are split into pieces of that length, and only
    the first piece may be shorter. ``ids`` holds little-endian uint32 values. Every row is treated
    as a document, even with a null or duplicate id. Other columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        encoder = tokenizer_broadcast.value["encoder"]
        for chunk in chunks(batches, size=CHUNK_BYTES):
            token_ids, offsets = encoder.encode(chunk["text"])
            ids_with_eos = np.insert(token_ids, offsets[1:], end_id)
            yield _build_piece_batch(
                chunk["doc_id"], ids_with_eos, np.diff(offsets) + 1, max_length
            )
        pa.default_memory_pool().release_unused()

    schema = f"{columns_to_ddl(docs, 'doc_id')}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", F.make_valid_utf8("text").alias("text")).mapInArrow(
        tokenize_and_split, schema
    )


def pack_pieces(pieces: DataFrame, *, max_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both contiguous from 0.

    Requires ``doc_id``, ``piece`` and ``length``. Other columns pass through, but existing
    ``sequence_id`` and ``offset`` columns are overwritten. Equal-length pieces are ordered by hash.
    """
    ranked_pieces, length_counts = number_rows_by_group(
        pieces, "length", ["doc_id", "piece"]
    )
    runs = plan_best_fit(dict(length_counts.collect()), max_length)
    # Each length splits at most two ranges of bins, and a bin holds fewer than sqrt(2 * max_length)
    # distinct lengths, so there are under 3 * max_length ** 1.5 runs regardless of corpus size.
    columns = np.array(runs, np.int64).reshape(-1, len(Run._fields)).T
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), names=Run._fields)
    )

    row_number = F.col("number")
    length = F.col("length")
    in_run = (
        (F.col("row.length") == length)
        & (row_number >= F.col("first"))
        & (row_number < F.col("end"))
    )
    packed_row = (
        F.col("row")
        .withField("sequence_id", F.expr("first_bin + (number - first) div per_bin"))
        .withField("offset", F.expr("used + (number - first) % per_bin * length"))
    )
    return (
        ranked_pieces.join(F.broadcast(plan), in_run)
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = lengths_to_run_ids(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_length
    )
    lengths = np.minimum(ends, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": binary_array(token_ids, 4 * lengths_to_offsets(lengths)).cast(
                pa.binary()
            ),
        }
    )
