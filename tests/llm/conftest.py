"""Small documents that the tests build; all texts are made up."""

from __future__ import annotations

import random

import pytest


def prose(seed: int, n: int, words: int = 400) -> str:
    """``n`` made-up words in lines of twelve."""
    rng = random.Random(seed)
    known = ["".join(rng.choices("abcdefghijklmnoprstuvwéß", k=rng.randint(2, 9))) for _ in range(words)]
    picked = rng.choices(known, k=n)
    return "\n".join(" ".join(picked[i : i + 12]) for i in range(0, n, 12))


ODD_TEXTS = [None, "", " \n\t ", "one", "One two", "é", "\n\n", "a" * 5000, "x " * 300]


@pytest.fixture()
def documents(spark):
    """Makes a documents table with a clashing extra column from a list of texts; ids count from 0."""

    def make(texts, first: int = 0):
        rows = [(first + i, t, "en", i) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, spans string, n_words int")

    return make
