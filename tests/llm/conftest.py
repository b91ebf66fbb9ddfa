"""Odd rows that every corpus operator must take."""

import random

import pytest
from pyspark.sql import functions as F

VOCABULARY = "the of and to in red blue Green café naïve 42 x7 über tea-pot mañana".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(VOCABULARY) + rng.choice([" ", " ", " ", ", ", ".\n", "  "]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    texts = [None, "", " ", "\n\t", "one", "two words", prose(1, 40), prose(1, 40), prose(2, 3000), "é" * 5000]
    return texts + [prose(seed, 60) for seed in range(3, 20)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Texts with missing and repeated ids, a repeated row, and columns with likely names."""
    rows = [(None if k == 4 else min(k, 12), text) for k, text in enumerate(odd_texts)]
    docs = spark.createDataFrame(rows + rows[-1:], "doc_id long, text string")
    clashing = ("fingerprint", "kept", "spans", "report", "contamination", "pieces", "id", "component", "n_words", "start")
    return docs.withColumns({name: F.lit(1) for name in clashing})
