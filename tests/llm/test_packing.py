import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketgauge.llm.best_fit import plan_best_fit
from marketgauge.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from marketgauge.llm.queries import packed_pieces, read_table, tokenizer_file
from marketgauge.llm.tokenizing import Encoder
from tests.llm.prose import generate_prose

EDGE_CASE_FRAGMENTS = [
    *"ab Z9 \n\t\r'.,<é\u00a0\u2003\u3000\x0b\x1c😀",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_best_fit_decreasing(lengths, capacity):
    """Return the sorted bin loads produced by best-fit decreasing bin packing."""
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            index for index, load in enumerate(bin_loads) if load + length <= capacity
        ]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=4,
    )
)
@example(texts=["ends in a blank line\n\n", None, "and the next starts with a word"])
def test_fragment_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert (
            token_ids[start:end].tolist()
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        )


@given(st.lists(st.integers(1, 16), max_size=80), st.integers(16, 33))
def test_plan_matches_reference_best_fit_decreasing(lengths, capacity):
    bin_loads = Counter()
    for run in plan_best_fit(Counter(lengths), capacity):
        for piece_index in range(run.end - run.first):
            bin_index = run.first_bin + piece_index // run.per_bin
            assert (
                bin_loads[bin_index]
                == run.used + piece_index % run.per_bin * run.length
            )
            bin_loads[bin_index] += run.length
    assert sorted(bin_loads) == list(range(len(bin_loads)))
    assert sorted(bin_loads.values()) == reference_best_fit_decreasing(
        lengths, capacity
    )


def test_plan_size_is_bounded_for_trillions_of_pieces(draw):
    counts = {length: draw.randrange(10**10) for length in range(1, 2049)}
    assert len(plan_best_fit(counts, 2048)) < 3 * 2048**1.5


def test_rejects_piece_exceeding_bin_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_best_fit({9: 1}, 8)


def test_sequences_preserve_token_ids_of_edge_case_documents(documents, draw):
    rows = [(doc_id, generate_prose(draw, draw.randint(1, 40))) for doc_id in range(30)]
    rows += [
        (30, None),
        (31, ""),
        (32, generate_prose(draw, 20_000)),
        (33, " a" * 63),
        (None, "no id"),
    ]
    rows += [rows[0], rows[0]]
    pieces_df = split_into_pieces(documents(rows), tokenizer_file(), max_length=64)
    packed_df = pack_pieces(pieces_df, max_length=64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    actual = Counter(
        (doc_id, piece, start, *sequences[sequence_id][offset : offset + length])
        for doc_id, piece, start, length, _, sequence_id, offset in pieces
    )

    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -64))):
            expected[
                (doc_id, piece, max(end - 64, 0), *token_ids[max(end - 64, 0) : end])
            ] += 1
    assert actual == expected
    assert sorted(map(len, sequences.values())) == reference_best_fit_decreasing(
        [row.length for row in pieces], 64
    )


def test_empty_input_returns_no_sequences(documents):
    assert assemble_sequences(
        pack_pieces(split_into_pieces(documents([]), tokenizer_file()))
    ).isEmpty()


def test_packs_corpus_contiguously_with_low_padding_overhead(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    sequence_lengths = defaultdict(int)
    for row in packed_pieces(spark, small_dir).orderBy("offset").collect():
        token_ids = [
            *tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids,
            0,
        ]
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.start :][: row.length], "<u4")
        )
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 2048
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths.values()) / 2048
