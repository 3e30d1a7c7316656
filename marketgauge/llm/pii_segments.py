"""Candidate segment generation and span-level feature extraction for the PII model.

Every entity of interest contains an anchor, such as a digit or a given name, or follows a cue, such
as a title. Only the windows around anchors and cues are therefore tokenized, wherever they occur.
These windows yield the same candidates and features as the full text.
"""

import re
import sys
import zlib
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import groupby

import numpy as np

from marketgauge.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
)
from marketgauge.llm.semi_crf import Candidates

MAX_TOKENS = 12
# A cue is a feature of the segments that start up to this many tokens after it.
CUE_TOKENS = 4
# Tokens on each side of an anchor, enough for the longest segment and its context features.
CONTEXT_TOKENS = MAX_TOKENS + CUE_TOKENS
# Start tokens per batch of candidates. Scoring one batch takes about 20 MB.
BATCH_STARTS = 2048

# Words that introduce PII or are part of it, grouped by word class.
LEXICON = {
    "given": "Ahmed Alice Amanda Andrew Anna Anthony Antonio Barbara Bob Brian Carlos Carmen Carol "
    "Charles Chris Claire Daniel David Elena Elizabeth Emily Emma Fatima George Hans Helen Ivan "
    "James Jane Javier Jean Jennifer Jessica John Jose Joseph Juan Julia Karen Kevin Klaus Laura "
    "Linda Lisa Lucia Luis Maria Marie Mary Matthew Michael Mohammed Nancy Olga Olivia Patricia "
    "Paul Peter Pierre Priya Richard Robert Sarah Sophie Stefan Steven Susan Thomas William Yuki",
    "title": "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Sr Sra",
    "street": "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Way Court Place Terrace",
    "month": "January February March April May June July August September October November "
    "December",
    "birth": "born birth birthday birthdate dob geboren naissance nacimiento",
    "identity": "ssn passport nino dni",
    "bank": "account acct iban card visa mastercard konto",
    "call": "phone tel telephone call mobile cell fax telefon",
    "secret": "password passwd pwd passphrase secret token key apikey bearer",
    "public": "version v release commit sha checksum isbn doi order invoice page ticket build",
    "at": "at",
    "dot": "dot",
}
WORD_CLASSES = {
    word.lower(): name for name, words in LEXICON.items() for word in words.split()
}
ANCHORS = "given", "at"
CUES = "title", "birth", "identity", "bank", "call", "secret", "public"

TOKEN = re.compile(r"(\s*)([^\W_]+|\S)")
CONTEXT_PATTERN = re.compile(rf"(?:{TOKEN.pattern}){{0,{CONTEXT_TOKENS}}}\s*")
# Sentinel token appended to every window.
BOUNDARY = "\n", ""
TOKEN_FEATURES_DTYPE = np.dtype(
    [(name, np.uint64) for name in ("word", "shape")]
    + [(name, np.int64) for name in ("gap", "length", "digits")]
    + [
        (name, bool)
        for name in "letters plain anchor cue opens closes new_line".split()
    ]
)


def find_candidate_windows(text: str) -> Iterator[tuple[int, int]]:
    """Yield the merged windows around anchors and cues in order, without splitting tokens."""
    start, end, reversed_text = 0, 0, text[::-1]
    for match in _anchor_pattern().finditer(text):
        context_start = (
            len(text)
            - CONTEXT_PATTERN.match(reversed_text, len(text) - match.start()).end()
        )
        if context_start > end:
            if end:
                yield start, end
            start = context_start
        end = CONTEXT_PATTERN.match(text, match.end()).end()
    if end:
        yield start, end


class Tokens:
    """Concatenated word and symbol tokens of short texts, with a boundary token after each text."""

    def __init__(self, texts: Sequence[str]) -> None:
        tokenized = [[*TOKEN.findall(text.rstrip()), BOUNDARY] for text in texts]
        vocab: dict[tuple[str, str], int] = {}
        token_ids = [
            vocab.setdefault(token, len(vocab)) for row in tokenized for token in row
        ]
        self._traits = np.array(
            [_traits(*token) for token in vocab], TOKEN_FEATURES_DTYPE
        )[token_ids]
        lengths = [len(row) for row in tokenized]
        self.offsets = lengths_to_offsets(lengths)
        self.texts = lengths_to_run_ids(lengths)
        char_offsets = lengths_to_offsets(self._traits["gap"] + self._traits["length"])
        self.ends = char_offsets[1:] - char_offsets[self.offsets[self.texts]]
        self.starts = self.ends - self._traits["length"]

        self._spaced = self._traits["gap"] > 0
        prefix_sum_fields = "length digits letters plain anchor new_line".split()
        self._before = {
            name: lengths_to_offsets(self._traits[name]) for name in prefix_sum_fields
        }
        self._before["spaced"] = lengths_to_offsets(self._spaced)
        # Index of the last cue or boundary before each token. Index -1 wraps to the final boundary.
        is_cue_or_boundary = self._traits["cue"] | (self._traits["length"] == 0)
        latest_idx = np.maximum.accumulate(
            np.where(is_cue_or_boundary, np.arange(len(token_ids)), -1)
        )
        self._cues = np.append(-1, latest_idx)[:-1]

    def candidates(self) -> Iterator[Candidates]:
        """Yield batches of single-line spans that contain an anchor or closely follow a cue."""
        token_features, cue_idx = self._traits, self._cues
        anchor_counts = self._before["anchor"]
        newline_counts = self._before["new_line"]
        follows_cue = token_features["cue"][cue_idx] & (
            np.arange(len(token_features)) - cue_idx <= 3
        )
        start_tokens = np.flatnonzero(token_features["opens"])
        near_anchor = (
            anchor_counts.take(start_tokens + MAX_TOKENS, mode="clip")
            > anchor_counts[start_tokens]
        )
        start_tokens = start_tokens[near_anchor | follows_cue[start_tokens]]
        for offset in range(0, len(start_tokens), BATCH_STARTS):
            starts = np.repeat(start_tokens[offset : offset + BATCH_STARTS], MAX_TOKENS)
            ends = starts + 1 + np.arange(len(starts)) % MAX_TOKENS
            starts = starts[ends < len(token_features)]
            ends = ends[ends < len(token_features)]
            is_anchored = (anchor_counts[ends] > anchor_counts[starts]) | (
                follows_cue[starts] & (ends - starts <= 4)
            )
            valid = (
                is_anchored
                & token_features["closes"][ends - 1]
                & (newline_counts[ends] == newline_counts[starts + 1])
            )
            yield Candidates(
                starts[valid], ends[valid], self._features(starts[valid], ends[valid])
            )

    def _features(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        token_features = self._traits
        cue_idx = self._cues
        last_idx = ends - 1
        word = token_features["word"]
        shape = token_features["shape"]
        has_gap = self._spaced

        def sum_over_spans(field: str) -> np.ndarray:
            return self._before[field][ends] - self._before[field][starts]

        def hash_spans(values: np.ndarray) -> np.ndarray:
            hashes = values[starts]
            for offset in range(1, MAX_TOKENS):
                active = np.flatnonzero(starts + offset < ends)
                indices = starts[active] + offset
                hashes[active] = (
                    hashes[active] * GOLDEN_GAMMA + values[indices] + has_gap[indices]
                )
            return hashes

        word_sequence_hash = hash_spans(word)
        digit_counts = np.minimum(sum_over_spans("digits"), 24)
        cue_word = np.where(
            starts - cue_idx[starts] <= CUE_TOKENS, word[cue_idx[starts]], 0
        )
        plain_word_counts = np.minimum(sum_over_spans("plain"), 3)
        gap_counts = np.minimum(sum_over_spans("spaced") - has_gap[starts], 4)
        templates = [
            (),
            (ends - starts,),
            (word_sequence_hash,),
            (hash_spans(shape),),
            (cue_word,),
            (cue_word, word_sequence_hash),
            (
                cue_word,
                np.minimum(starts - cue_idx[starts], CUE_TOKENS + 1),
                gap_counts,
            ),
            (digit_counts, sum_over_spans("letters") > 0),
            (plain_word_counts, gap_counts),
            (np.minimum(sum_over_spans("length") // 4, 10), gap_counts > 0),
            (word[starts],),
            (word[last_idx],),
            (shape[starts],),
            (shape[last_idx],),
            (word[starts], word[last_idx]),
            (word[starts - 1], has_gap[starts]),
            (word[ends], has_gap[ends]),
            (has_gap[starts], has_gap[starts - 1], word[starts - 1]),
            (
                has_gap[ends],
                has_gap.take(ends + 1, mode="wrap")
                | (token_features["length"][ends] == 0),
            ),
        ]
        features = np.empty((len(starts), len(templates)), np.uint64)
        for template_idx, parts in enumerate(templates):
            hashes = np.full(len(starts), template_idx + 1, np.uint64)
            for part in parts:
                hashes = hashes * GOLDEN_GAMMA + part.astype(np.uint64)
            features[:, template_idx] = mix64(hashes)
        return features


@cache
def _anchor_pattern() -> re.Pattern:
    """Build a regex that matches to the end of each token ``_traits`` marks as an anchor or cue."""
    words = sorted(
        word for word, name in WORD_CLASSES.items() if name in ANCHORS + CUES
    )
    # Group by first letter so that a single comparison rules out most words.
    word_alternation = "|".join(
        f"{initial}(?:{'|'.join(word[1:] for word in group)})"
        for initial, group in groupby(words, lambda word: word[0])
    )
    digits = filter(str.isdigit, map(chr, range(sys.maxunicode + 1)))
    non_decimal_digits = "".join(digit for digit in digits if not digit.isdecimal())
    # Only non-ASCII characters are checked against this large character class.
    non_ascii_digit = rf"[^\x00-\x7F](?<=[\d{non_decimal_digits}])"
    return re.compile(
        rf"@|[0-9][^\W_]*|{non_ascii_digit}[^\W_]*|(?<![^\W_])(?i:{word_alternation})(?![^\W_])"
    )


def _traits(gap: str, token: str) -> tuple:
    """Return a token's features as a ``TOKEN_FEATURES_DTYPE`` record.

    ``word`` hashes its word class or coarse form; ``shape`` hashes its form, case and length bucket.
    """
    is_word, length = token.isalnum(), len(token)
    digit_count = 0 if token.isalpha() else sum(map(str.isdigit, token))
    if not is_word:
        form = shape = token
    elif digit_count == length:
        form, shape = "number", f"number{min(length, 20)}"
    else:
        case = "lower" if token.islower() else "upper" if token.isupper() else "mixed"
        form = "code" if digit_count else "capital" if token.istitle() else case
        shape = f"{form}{case}{min(length // 8, 5) if digit_count or length > 15 else length == 1}"
    word_class = WORD_CLASSES.get(token.lower())
    if word_class in ("given", "title", "street", "month") and token.islower():
        word_class = None
    return (
        zlib.crc32((word_class or form).encode()),
        zlib.crc32(shape.encode()),
        len(gap),
        length,
        digit_count,
        is_word and digit_count < length,
        form == "lower" and not word_class,
        digit_count > 0 or token == "@" or word_class in ANCHORS,
        word_class in CUES,
        is_word or token in ("+", "("),
        is_word,
        "\n" in gap,
    )
