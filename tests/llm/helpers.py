"""Small made-up texts for the tests of the text operators."""

import random

SYLLABLES = ["ba", "ko", "mi", "tu", "re", "sol", "van", "dur", "pel", "ix", "ora", "lem"]


def words(seed, n):
    """n invented words; equal seeds give equal words."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n)]


def text(seed, n):
    return " ".join(words(seed, n))
