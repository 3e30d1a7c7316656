"""Noisy labelling functions (voters) for toxicity, based on lexicons and regex patterns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketgauge.llm.arrays import HashIndex
from marketgauge.llm.words import PUNCTUATION_TRANSLATION, Words

# Common abusive words, grouped by category and language.
LEXICONS = {
    "insults": "idiot idiots moron morons imbecile cretin stupid dumb loser losers clown jerk fool",
    "contempt": "pathetic worthless disgusting despicable repulsive vile",
    "dehumanising": "scum scumbag trash filth vermin subhuman parasites degenerates",
    "profanity": "fuck fucking fucker shit bullshit bitch bastard asshole dickhead cunt",
    "german": "arschloch dummkopf vollidiot trottel abschaum wichser scheiße miststück",
    "french": "connard connasse salope abruti crétin imbécile ordure merde",
    "spanish": "idiota estúpido imbécil gilipollas pendejo cabrón escoria mierda",
}
# Regular expressions for abusive phrases, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)?(?: such)?(?: an?)? (?:idiot|moron|loser|stupid|ugly)",
    "threat": r"(?i)\bi(?:'ll| will|'m going to| am going to) (?:kill|hurt|beat|destroy) you",
    "death_wish": r"(?i)\b(?:kill yourself|go die|drop dead|hope you die|deserves? to die)",
    "dismissal": r"(?i)\b(?:shut up|go to hell|screw you|piss off|nobody likes you|i hate you)",
    "masked_profanity": r"(?i)\b(?:f\*+c?k|sh[*1]t|b[*1]tch|a[*$]{2}hole|[i1]d[i1]0t|m0r[o0]n)",
}
# A term is a whole word or a byte prefix, which serves as a crude language-agnostic stem.
STEM_BYTES = range(4, 9)
# The dense_abuse voter fires above a rate of one lexicon match per DENSE_WORDS words. The tirade
# voter needs multiple matches and a rate above one per TIRADE_WORDS words.
DENSE_WORDS, TIRADE_WORDS = 150, 75


def terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and term hashes, first for whole words and then for each stem length."""
    yield np.arange(len(words.hashes)), words.hashes
    yield from map(words.stem_hashes, STEM_BYTES)


def hash_lexicon(entries: str) -> np.ndarray:
    """Return the term hashes of a space-separated word list."""
    return Words(pa.array([entries]), PUNCTUATION_TRANSLATION).hashes


class Vocabulary:
    """Distinct ``terms`` in priority order. Each word matches only its highest-priority term."""

    def __init__(self, *lexicons: np.ndarray) -> None:
        entries = np.concatenate(lexicons)
        self.terms = entries[np.sort(np.unique(entries, return_index=True)[1])]
        self._index, self._numbers = HashIndex(self.terms), np.argsort(self.terms)

    def __len__(self) -> int:
        return len(self.terms)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and term index of each word that matches the vocabulary."""
        term_ids = np.full(len(words.hashes), len(self))
        for word_indices, hashes in terms(words):
            hits, slots = self._index.find(hashes)
            np.minimum.at(term_ids, word_indices[hits], self._numbers[slots])
        word_indices = np.flatnonzero(term_ids < len(self))
        return (
            np.searchsorted(words.offsets, word_indices, "right") - 1,
            term_ids[word_indices],
        )

    def membership(self, *lexicons: np.ndarray) -> np.ndarray:
        """Return a boolean membership matrix with one row per term and one column per lexicon."""
        return np.column_stack([np.isin(self.terms, lexicon) for lexicon in lexicons])


class Voters:
    """Labelling functions: one per lexicon and pattern, plus four that aggregate their matches."""

    def __init__(
        self, lexicons: dict[str, np.ndarray], patterns: dict[str, str]
    ) -> None:
        self.names = [
            *lexicons,
            *patterns,
            "repeated_abuse",
            "dense_abuse",
            "tirade",
            "civil",
        ]
        self.polarities = np.array([1] * (len(self.names) - 1) + [0])
        self._patterns = list(patterns.values())
        self._vocabulary = Vocabulary(*lexicons.values())
        self._listed_in = self._vocabulary.membership(*lexicons.values())

    def votes(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Return a boolean text-by-voter matrix of votes. Only ``civil`` fires on a null text."""
        text_ids, term_ids = self._vocabulary.find(words)
        lexicon_votes = np.zeros((len(texts), self._listed_in.shape[1]), bool)
        np.logical_or.at(lexicon_votes, text_ids, self._listed_in[term_ids])
        pattern_votes = [
            pc.match_substring_regex(texts, pattern).fill_null(False).to_numpy(False)
            for pattern in self._patterns
        ]
        hit_counts = np.bincount(text_ids, minlength=len(texts))
        is_dense = hit_counts * DENSE_WORDS > words.counts
        is_tirade = (hit_counts > 1) & (hit_counts * TIRADE_WORDS > words.counts)
        is_civil = ~np.any([is_dense, *pattern_votes], axis=0)
        return np.column_stack(
            [
                lexicon_votes,
                *pattern_votes,
                hit_counts > 1,
                is_dense,
                is_tirade,
                is_civil,
            ]
        )
