"""Small made-up corpora for the tests."""

import random

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"{rng.choice(WORDS)}{rng.randrange(vocabulary)}" for _ in range(n))


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


# Texts that are missing, blank, one long word, or hold unusual characters.
ODD_TEXTS = [None, "", "   \n\t", "x", "é" * 300, "a" * 20_000, "one two", "\x1c\x85word word", "line\n\nline\nline"]
