"""Detect and mask personally identifiable information (PII) in text.

Regex patterns detect PII that has a fixed format and can be validated. A semi-Markov conditional
random field (CRF) adds entities that need context: names, addresses, birth dates, identity and
account numbers, local phone numbers, obfuscated email addresses and secrets. It also separates
adjacent entities that a regex would merge, such as a phone number followed by a card number.
Detection runs in a single pass without a shuffle.
"""

from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from marketgauge.llm.pii_examples import generate_example_texts
from marketgauge.llm.pii_patterns import Span, find_pattern_spans
from marketgauge.llm.pii_segments import Tokens, find_candidate_windows
from marketgauge.llm.semi_crf import Candidates, SemiCrf, fit_semi_crf
from marketgauge.llm.words import make_text_udf

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
# Every PII pattern requires at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


class PiiModel(NamedTuple):
    """A fitted semi-Markov CRF and the PII kind of each entity label, starting at label 1."""

    field: SemiCrf
    kinds: list[str]

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's PII spans sorted by start offset, with regex matches first on ties."""
        passes_prefilter = pc.match_substring_regex(
            texts, PREFILTER_PATTERN
        ).to_pylist()
        spans: list[list[Span]] = []
        window_origins, windows, regex_masks = [], [], []
        for row, text in enumerate(texts.fill_null("").to_pylist()):
            spans.append(find_pattern_spans(text) if passes_prefilter[row] else [])
            regex_masks.append(np.zeros(len(text), bool))
            for span in spans[row]:
                regex_masks[row][span.start : span.end] = True
            for start, end in find_candidate_windows(text):
                window_origins.append((row, start))
                windows.append(text[start:end])

        tokens = Tokens(windows)
        for start_token, end, label in (
            self.field.decode(tokens.candidates()) if windows else []
        ):
            row, offset = window_origins[tokens.texts[start_token]]
            start = offset + int(tokens.starts[start_token])
            end = offset + int(tokens.ends[end - 1])
            if not regex_masks[row][start:end].all():
                spans[row].append(Span(self.kinds[label - 1], start, end))
        return [sorted(text_spans, key=lambda span: span.start) for text_spans in spans]


def detect_pii_spans(text: Column, model: PiiModel | None = None) -> Column:
    """Return the ``kind``, ``start`` and exclusive ``end`` of each PII span, in code points.

    The kinds ``email``, ``ip``, ``card`` and ``phone`` come from regex matches and are always kept,
    even if they overlap. Model spans are added unless regex matches already cover them fully. A
    null or empty text has no spans. The default model is trained on synthetic examples.
    """
    model = model or default_model()
    return_type = "array<struct<kind: string, start: long, end: long>>"
    return make_text_udf(
        lambda texts: pa.array(model.find(texts), SPANS_TYPE), return_type
    )(text)


def mask_pii(text: Column, model: PiiModel | None = None) -> Column:
    """Replace each span found by ``detect_pii_spans`` with its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first span. Nulls are preserved.
    """
    model = model or default_model()

    def mask_batch(texts: pa.Array) -> pa.Array:
        batch_spans = model.find(texts)
        masked = [
            _mask_spans(texts[row].as_py(), spans)
            for row, spans in enumerate(batch_spans)
            if spans
        ]
        return pc.replace_with_mask(
            texts, list(map(bool, batch_spans)), pa.array(masked, texts.type)
        )

    return make_text_udf(mask_batch, "string")(text)


def fit_pii_model(examples: Iterable[tuple[str, list[Span]]]) -> PiiModel:
    """Fit a model on up to a few thousand sentences annotated with PII spans.

    Spans that are not candidate segments, because they lack an anchor or are too long, are ignored.
    """
    texts, spans = zip(*examples, strict=True)
    kinds = sorted({span.kind for text_spans in spans for span in text_spans})
    label_by_span = {
        (row, span.start, span.end): kinds.index(span.kind) + 1
        for row, text_spans in enumerate(spans)
        for span in text_spans
    }
    tokens = Tokens(texts)
    candidates = Candidates(
        *map(np.concatenate, zip(*tokens.candidates(), strict=True))
    )
    first_idx = candidates.starts
    last_idx = candidates.ends - 1
    span_keys = np.column_stack(
        [tokens.texts[first_idx], tokens.starts[first_idx], tokens.ends[last_idx]]
    )
    labels = np.array([label_by_span.get(tuple(key), 0) for key in span_keys.tolist()])
    return PiiModel(
        fit_semi_crf(candidates, labels, tokens.offsets, len(kinds) + 1), kinds
    )


@cache
def default_model() -> PiiModel:
    """Return the cached model trained on the synthetic example sentences."""
    return fit_pii_model(generate_example_texts())


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in spans:
        if start >= position:
            parts += text[position:start], f"[{kind.upper()}]"
        position = max(position, end)
    return "".join([*parts, text[position:]])
