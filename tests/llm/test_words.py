import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketgauge.llm.arrays import HashIndex, mix64
from marketgauge.llm.words import (
    PUNCTUATION_TRANSLATION,
    WHITESPACE_TRANSLATION,
    Words,
    chunks,
)

TEXTS = st.lists(
    st.none() | st.text("aAb1 \n\t\x00.-éÉ\u00a0", max_size=40), max_size=5
)


@settings(deadline=None)
@given(TEXTS)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts):
    for translation, token_pattern in (
        (WHITESPACE_TRANSLATION, rb"[^\x20\x09-\x0D]+"),
        (PUNCTUATION_TRANSLATION, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        expected = [
            re.findall(token_pattern, (text or "").encode().lower()) for text in texts
        ]
        actual = Words(pa.array(texts, pa.string()), translation)
        assert actual.counts.tolist() == [len(tokens) for tokens in expected]
        for size in 1, 3:
            ngrams = [
                tuple(tokens[i : i + size])
                for tokens in expected
                for i in range(len(tokens))
            ]
            hashes = actual.gram_hashes(size).tolist()
            assert (
                len(set(ngrams))
                == len(set(hashes))
                == len(set(zip(ngrams, hashes, strict=True)))
            )


def test_long_word_hashes_depend_on_every_byte_and_block_order():
    variants = ["x" * i + "y" + "x" * (40 - i) for i in range(41)]
    variants += ["head----" + "a" * 8 + "b" * 8, "head----" + "b" * 8 + "a" * 8]
    assert len(set(Words(pa.array(variants), WHITESPACE_TRANSLATION).hashes)) == len(
        variants
    )


def test_chunking_preserves_rows_and_isolates_oversized_text():
    texts = ["a" * 10, None, "b" * 5000, "", "c" * 10]
    batches = chunks([pa.record_batch({"text": texts})], size=99)
    assert [batch["text"].to_pylist() for batch in batches] == [
        texts[:2],
        texts[2:3],
        texts[3:],
    ]


def test_hash_index_finds_only_known_hashes():
    hashes = mix64(np.arange(1, 5000, dtype=np.uint64))
    index = HashIndex(hashes[::7])
    positions, slots = index.find(hashes)
    assert positions.tolist() == list(range(0, len(hashes), 7))
    assert (index.keys[slots] == hashes[positions]).all()
    assert not HashIndex(hashes[:0]).find(hashes)[0].size
