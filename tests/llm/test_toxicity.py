"""The toxicity classifier on invented texts that it did not learn from."""

import random

import pytest
from pyspark.sql import functions as F

from logsift.llm import toxicity

INSULTS = "blockhead nincompoop dunderhead".split()
SYLLABLES = "ka lo mi ren tu sha vel or ing pa de".split()


def invented(rng, toxic: int) -> str:
    """A made-up text; a toxic one holds one made-up insult."""
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(rng.randint(5, 80))]
    if toxic:
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS).title() + rng.choice([".", ",", ""]))
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    labels = [k % 4 == 0 for k in range(600)]
    return toxicity.train([invented(rng, y) for y in labels], list(map(int, labels)))


def test_held_out_accuracy(model):
    rng, score = random.Random(2), model.scorer()
    scores = [(y, score(invented(rng, y)) >= toxicity.THRESHOLD) for y in [0, 1] * 300]
    assert sum(found for y, found in scores if y) >= 0.95 * 300
    assert sum(found for y, found in scores if not y) <= 0.03 * 300


def test_long_text_scores_like_its_worst_part(model, monkeypatch):
    """Chunks change nothing, wherever they end."""
    text, score = invented(random.Random(3), 0) + " Blockhead, " + invented(random.Random(4), 0) * 30, model.scorer()
    whole = score(text)
    assert whole >= toxicity.THRESHOLD
    for size in (20, 64, 1000):
        monkeypatch.setattr(toxicity, "CHUNK", size)
        assert score(text) == pytest.approx(whole)


def test_odd_documents(spark, odd_docs, odd_texts, model):
    score = model.scorer()
    rows = odd_docs.select("text", toxicity.toxicity(F.col("text"), model).alias("found")).collect()
    assert [r["found"] for r in rows] == pytest.approx([score(r["text"]) for r in rows])
    assert len(rows) == len(odd_texts) + 1 and score(None) == score("")


def test_without_labels(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.labelled_sample(odd_docs, none, "doc_id", "text", "toxic") == ([], [])
    assert 0 <= toxicity.train([], []).scorer()("any text") <= 1


def test_thresholds_by_language(spark):
    rows = [("de", s / 10, int(s >= 4)) for s in range(10)] + [("fr", s / 10, int(s >= 8)) for s in range(10)] + [(None, 0.5, 0)]
    found = toxicity.language_thresholds(spark.createDataFrame(rows, "lang string, s double, y int"), "lang", "s", "y")
    assert {r["language"]: r["threshold"] for r in found.collect()} == {"de": 0.4, "fr": 0.8}
