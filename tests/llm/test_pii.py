"""All names, numbers and credentials in this file are synthetic test data."""

import re
import tracemalloc
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketgauge.llm.pii import default_model, mask_pii, detect_pii_spans
from marketgauge.llm.pii_examples import generate_example_texts
from marketgauge.llm.pii_patterns import find_pattern_spans
from marketgauge.llm.pii_segments import WORD_CLASSES, Tokens, find_candidate_windows
from marketgauge.llm.queries import personal_data, read_table
from marketgauge.llm.semi_crf import viterbi_decode
from tests.llm.prose import sorted_tuples, generate_prose

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.-+ (09é😀٣",
    "a@b.c",
    "1.2.3",
    "256",
    "0255",
    "4111111111111111",
    "+1 555 010 99",
]


def find_reference_spans(text):
    def is_valid_match(kind, matched_text):
        digits = [int(digit) for digit in re.findall("[0-9]", matched_text)][::-1]
        luhn_sum = sum(
            int(c) for i, digit in enumerate(digits) for c in str(digit * (1 + i % 2))
        )
        return (
            kind == "email"
            or (kind == "ip" and max(map(int, matched_text.split("."))) <= 255)
            or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
            or (kind == "phone" and 10 <= len(digits) <= 15)
        )

    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


@pytest.mark.parametrize("seed", range(25))
def test_viterbi_returns_highest_scoring_segmentation(seed):
    rng, num_tokens = np.random.default_rng(seed), 7
    spans = [
        (start, end)
        for end in range(1, num_tokens + 1)
        for start in range(max(end - 3, 0), end)
    ]
    scores = rng.normal(-1.5, 2, (len(spans), 2))
    transitions = rng.normal(0, 1, (3, 3))
    transitions[0, 0] = 0

    def iter_segmentations(start):
        if start == num_tokens:
            yield []
            return
        entities = [
            (*span, label) for span in spans if span[0] == start for label in (1, 2)
        ]
        for first in [(start, start + 1, 0), *entities]:
            yield from ([first, *rest] for rest in iter_segmentations(first[1]))

    def score_segmentation(segments):
        emission_score = sum(
            scores[spans.index(segment[:2]), segment[2] - 1]
            for segment in segments
            if segment[2]
        )
        labels = [0, *(label for _, _, label in segments), 0]
        return emission_score + sum(
            transitions[label_pair] for label_pair in pairwise(labels)
        )

    expected = [
        segment
        for segment in max(iter_segmentations(0), key=score_segmentation)
        if segment[2]
    ]
    assert viterbi_decode([(*np.array(spans).T, scores)], transitions) == expected


def test_error_rate_on_held_out_examples():
    texts, true_spans = zip(*generate_example_texts(500, seed=1), strict=True)
    model = default_model()
    false_negatives = 0
    false_positives = 0
    for expected, predicted in zip(
        true_spans, model.find(pa.array(texts)), strict=True
    ):
        false_negatives += sum(
            not any(p.start <= e.start and e.end <= p.end for p in predicted)
            for e in expected
        )
        false_positives += sum(
            span.kind in model.kinds and span not in expected for span in predicted
        )
    assert false_negatives + false_positives < 0.02 * sum(map(len, true_spans))


def test_masks_pii_and_preserves_clean_text(documents, draw):
    clean_text = "Release 3.12 came out on October 2, 2023 under CC BY-SA 4.0, for 1,000,000 users."
    long_text = generate_prose(draw, 100_000)
    expected = {
        "😀 Ask John Carter at 221 Baker Street or call (555) 010-4567.": (
            "😀 Ask [NAME] at [ADDRESS] or call [TELEPHONE]."
        ),
        "Dr. Okafor was born on March 3, 1985, SSN 000-05-1120.": (
            "Dr. [NAME] was born on [BIRTH_DATE], SSN [NATIONAL_ID]."
        ),
        "mail jo [at] example [dot] org, password: hunter22": "mail [MAILBOX], password: [SECRET]",
        "see +1 (269) 555-0196 4111111111111111 here": "see [TELEPHONE] [ACCOUNT] here",
        "jo@10.0.0.1 paid with 4111-1111-1111-1111": "[EMAIL] paid with [CARD]",
        f"{long_text} a@b.example {'x' * 10**5}": f"{long_text} [EMAIL] {'x' * 10**5}",
        clean_text: clean_text,
        "": "",
        None: None,
    }
    rows = [*enumerate(expected), (None, clean_text), (8, None)]
    docs_df = documents(rows)
    actual = docs_df.select("doc_id", mask_pii(docs_df.text)).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        (doc_id, expected[text]) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "before, entity, kind",
    [
        ("pwd: ", "tulip", "secret"),
        ("passphrase: ", "tulip", "secret"),
        ("SECRET: ", "tulip", "secret"),
        ("password:" + " " * 200, "tulip", "secret"),
        ("mail ", "jo [AT] example [DOT] org", "mailbox"),
        ("SSN: ", "٠٠٠-٠٥-١١٢٠", "national_id"),
    ],
    ids=["pwd", "passphrase", "upper_case", "padded", "disguised", "arabic_digits"],
)
def test_detects_pii_without_unrelated_anchor_nearby(before, entity, kind):
    actual = default_model().find(pa.array([before + entity]))
    assert actual == [[(kind, len(before), len(before + entity))]]


def test_windowed_decoding_matches_full_text_decoding(draw):
    def decode_windows(text, windows):
        tokens = Tokens([text[start:end] for start, end in windows])
        offsets = np.array([start for start, _ in windows])[tokens.texts]
        starts = (offsets + tokens.starts).tolist()
        ends = (offsets + tokens.ends).tolist()
        candidates = [
            (starts[first], ends[end - 1], features.tobytes())
            for batch in tokens.candidates()
            for first, end, features in zip(*batch, strict=True)
        ]
        entities = default_model().field.decode(tokens.candidates())
        return candidates, [
            (starts[first], ends[end - 1], label) for first, end, label in entities
        ]

    keywords = [
        convert_case(word)
        for word in WORD_CLASSES
        for convert_case in (str.lower, str.title, str.upper)
    ]
    anchors = [*keywords, *["@", "7", "٣", "m²", "a1b2c", "\N{KELVIN SIGN}ey"] * 10]
    separators = [" ", " ", ": ", "_", "\n", " " * 100, f" {'x' * 100} "]
    for anchor in anchors:
        text = draw.choice(["", " "])
        for word in (anchor, draw.choice(anchors)):
            text += generate_prose(draw, 48)[: draw.randrange(300)] + word.join(
                draw.choices(separators, k=2)
            )
        text += generate_prose(draw, 32)[: draw.randrange(200)]
        assert decode_windows(
            text, list(find_candidate_windows(text)) or [(0, 0)]
        ) == decode_windows(text, [(0, len(text))])


def test_scans_entire_numeric_table_with_bounded_memory():
    table_text = "7 41 365 " * 20_000
    model = default_model()
    tracemalloc.start()
    try:
        (spans,) = model.find(pa.array([table_text + "SSN: 000-05-1120"]))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert spans == [("national_id", len(table_text) + 5, len(table_text) + 16)]
    assert peak_bytes < 60 * 2**20


def test_spans_use_code_point_offsets_and_may_overlap(documents):
    docs_df = documents([(1, "😀 jo@10.0.0.1"), (2, None), (3, "")])
    actual = docs_df.orderBy("doc_id").select(detect_pii_spans(docs_df.text)).collect()
    assert [spans for (spans,) in actual] == [[("email", 2, 13), ("ip", 5, 13)], [], []]
    assert documents([]).select(detect_pii_spans("text")).isEmpty()


def test_corpus_report_includes_all_pattern_spans_and_flags_no_clean_text(
    spark, small_dir
):
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    actual = personal_data(spark, small_dir).collect()
    assert len(actual) == len(texts)
    for doc_id, *counts, digest, spans in actual:
        reference_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in reference_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == sha256(",".join(reference_spans).encode()).hexdigest()
        assert set(reference_spans) <= set(spans.split(","))
        assert not spans or re.search("[0-9]{2}|@|token = ", texts[doc_id])
