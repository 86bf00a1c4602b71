"""Small documents made up for these tests, with odd rows: null, empty, repeated and very long texts."""

from __future__ import annotations

import random

WORDS = "the river and a hill under old stone bridge where boats pass slowly by night with light on water".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(words))


def documents(spark, texts: list, first_id: int = 0, **columns):
    """One row per text with ids from ``first_id``; the same column may be given for all rows."""
    rows = [(first_id + i, t, *columns.values()) for i, t in enumerate(texts)]
    kinds = "".join(f", {c} {'long' if isinstance(v, int) else 'string'}" for c, v in columns.items())
    return spark.createDataFrame(rows, "doc_id long, text string" + kinds)


ODD_TEXTS = [None, "", " \n\t ", "one", "Ä ß 日本語 \U0001f600", "a" * 3000, "x y " * 900, "\r\n" * 5, "same text twice", "same text twice"]
