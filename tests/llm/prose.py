"""Synthetic text generators for tests."""

import random

SYLLABLES = "ka lo mi ne su ta ri vo é ßa ño da pe gu zi".split()


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences totaling roughly ``num_words`` words, with random line breaks."""
    sentences = (
        " ".join(words(rng, rng.randint(4, 12))) for _ in range(max(num_words // 8, 1))
    )
    return "".join(
        f"{sentence.capitalize()}." + rng.choice("  \n") for sentence in sentences
    ).strip()


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with up to ``num_edits`` randomly chosen words replaced."""
    tokens = text.split()
    for word in words(rng, num_edits):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


def sorted_tuples(rows) -> list[tuple]:
    """Convert rows to tuples and sort them in a null-safe order."""
    return sorted(map(tuple, rows), key=repr)
