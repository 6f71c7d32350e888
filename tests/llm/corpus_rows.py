"""Small made-up documents for the corpus operators, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start int, kind string, words string"

# Invented words; no text here comes from a real person or service.
WORDS = (
    "the of and to in harbour lantern copper meadow signal orbit velvet thunder pocket river "
    "marble candle forest engine window paper silver garden bridge winter summer castle island"
).split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) * (rng.random() < 0.5) for _ in range(n))


def table(spark, texts, ids=None, sources=None):
    """Documents with those texts, and extra columns whose names operators might use."""
    ids = range(len(texts)) if ids is None else ids
    sources = sources or [f"s{i % 4}" for i in range(len(texts))]
    rows = [(i, t, "en", s, None, 7, "x", "y") for i, t, s in zip(ids, texts, sources)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", "   \n\t", "one", "one two", "Ünï cödé 𝄞 tēxt", "a\x0bb\x0cc\rd", "  x ▁ y"]
