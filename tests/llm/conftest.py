"""Small document tables with odd rows, made up for these tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string, component_id int"


def prose(seed: int, n_words: int = 120) -> str:
    """Invented words; the same seed gives the same text."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioutnrsld", k=rng.randint(2, 9))) for _ in range(n_words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls, empty and very long texts, copies and ties, with further columns named like results."""
    texts = [None, "", "   \n\t", "x", prose(1), prose(1), prose(1) + " end", "word " * 30_000, prose(2, 40_000),
             "12 34 !!", "a\x00b\x1fc d", "ÄÖ ß 日本 🦄", None, "", "x"]
    rows = [(k, t, None if k % 3 == 0 else "en", None if k % 4 == 0 else "s1", len(t or ""), "own", None, 7)
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
