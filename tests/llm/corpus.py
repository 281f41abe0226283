"""Invented words and documents for the corpus tests; none of the texts is real."""

from __future__ import annotations

import random

DOCS = "extra string, doc_id bigint, text string, score double"


def prose(seed: int, words: int) -> list[str]:
    """Random words that no other seed gives in the same order."""
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 8))) for _ in range(words)]


def documents(spark, texts: dict):
    """Documents with columns whose names clash with those that the operators add."""
    return spark.createDataFrame([("x", i, t, 0.25) for i, t in texts.items()], DOCS)
