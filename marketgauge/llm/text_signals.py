"""Document-level text quality signals for any language that separates words with spaces."""

import string

import numpy as np
import pyarrow as pa

from marketgauge.llm.arrays import lengths_to_run_ids, run_starts
from marketgauge.llm.words import WHITESPACE_TRANSLATION, Words

# Byte classes. Non-ASCII bytes count as letters, and unlisted bytes count as symbols.
LETTER, CAPITAL, DIGIT, STOP, PUNCTUATION, LINE_BREAK, BLANK, SYMBOL = range(8)
BYTE_CLASS_MEMBERS = {
    LETTER: string.ascii_lowercase.encode() + bytes(range(128, 256)),
    CAPITAL: string.ascii_uppercase.encode(),
    DIGIT: string.digits.encode(),
    STOP: b".?",
    PUNCTUATION: b",;:'\"()-",
    LINE_BREAK: b"\n",
    BLANK: b" \t\r",
}
BYTE_CLASS_TABLE = bytes(
    next(
        (
            byte_class
            for byte_class, members in BYTE_CLASS_MEMBERS.items()
            if byte in members
        ),
        SYMBOL,
    )
    for byte in range(256)
)
SIGNALS = (
    "words",
    "mean_word_bytes",
    "words_per_line",
    "letter_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "punctuation_share",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "capitalised_word_share",
    "sentence_end_share",
    "stutter_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
)


def compute_signals(texts: pa.Array) -> np.ndarray:
    """Return one row of ``SIGNALS`` per text. Null and empty texts produce all zeros."""
    words = Words(texts, WHITESPACE_TRANSLATION)
    num_texts = len(texts)
    byte_classes = np.frombuffer(words.source.translate(BYTE_CLASS_TABLE), np.uint8)
    text_ids = lengths_to_run_ids(words.counts)
    divisor = np.maximum(words.counts, 1)
    word_bytes = np.bincount(text_ids, words.lengths, num_texts)

    def count_bytes(byte_class: int) -> np.ndarray:
        return np.add.reduceat(
            byte_classes == byte_class, words.text_offsets[:-1], dtype=np.int32
        )

    def word_share(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids[mask], minlength=num_texts) / divisor

    first_class = byte_classes[words.starts]
    last_class = byte_classes[words.starts + words.lengths - 1]
    distinct_words, top_word_counts = _hash_frequency_stats(
        words.hashes, text_ids, num_texts
    )
    distinct_trigrams, _ = _hash_frequency_stats(
        words.gram_hashes(3), text_ids, num_texts
    )
    share_classes = LETTER, CAPITAL, DIGIT, SYMBOL, PUNCTUATION
    return np.column_stack(
        [
            words.counts,
            word_bytes / divisor,
            words.counts / count_bytes(LINE_BREAK),
            *(
                count_bytes(byte_class) / np.maximum(word_bytes, 1)
                for byte_class in share_classes
            ),
            word_share(words.lengths <= 3),
            word_share(words.lengths > 20),
            word_share((first_class > CAPITAL) & (last_class > CAPITAL)),
            word_share(first_class == CAPITAL),
            word_share(last_class == STOP),
            word_share(~(run_starts(words.hashes) | run_starts(text_ids))),
            (words.counts - distinct_words) / divisor,
            top_word_counts / divisor,
            (words.counts - distinct_trigrams) / divisor,
        ]
    )


def _hash_frequency_stats(
    hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, ...]:
    """Return the number of distinct hashes and the highest hash frequency for each text."""
    keys = np.sort(text_ids << 47 | (hashes >> np.uint64(17)).view(np.int64))
    starts = np.flatnonzero(run_starts(keys))
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, text_ids[starts], np.diff(starts, append=len(keys)))
    return np.bincount(text_ids[starts], minlength=num_texts), max_counts
