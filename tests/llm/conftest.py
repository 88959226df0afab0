"""Small tables for the training-data operators."""

from __future__ import annotations

import random

import pytest

DIGITS_TO_LETTERS = str.maketrans("0123456789", "abcdefghij")
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""

    def build(rows):
        return spark.createDataFrame([(*r, *[None] * (4 - len(r)), len(r[1] or "")) for r in rows], DOCUMENT)

    return build


@pytest.fixture
def prose():
    """Makes up text: words of a small vocabulary in random order, the same for the same seed."""

    def make(seed: int, words: int, vocabulary: int = 4000) -> str:
        draw = random.Random(seed)
        return " ".join("w" + str(draw.randrange(vocabulary)).translate(DIGITS_TO_LETTERS) for _ in range(words))

    return make
