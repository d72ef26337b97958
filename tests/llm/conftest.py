"""Small document tables shared by the text operators' tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="session")
def table(spark):
    """Make a documents table of (id, text) pairs, over several partitions."""
    def make(rows):
        full = [(key, text, "en", "made up", len(text or "")) for key, text in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(3)

    return make


@pytest.fixture
def prose():
    """Random sentences of made-up words; equal seeds give equal texts."""
    def make(seed, words, vocabulary=400):
        rng = random.Random(str(seed))
        return " ".join(f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.randrange(vocabulary)}"
                        for _ in range(words))

    return make
