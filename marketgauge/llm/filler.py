"""Random filler text for synthetic training data, so models learn no language-specific patterns."""

import random
import string


def generate_filler_text(rng: random.Random, min_words: int, max_words: int) -> str:
    """Generate between ``min_words`` and ``max_words`` random lower-case words, inclusive."""
    lengths = [rng.randint(2, 9) for _ in range(rng.randint(min_words, max_words))]
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    )
