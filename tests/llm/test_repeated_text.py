import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsift.llm import repeated_text


def plain_removal(texts):
    """What stays of each text, by listing every string of 200 bytes."""
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[k:k + 200] for d in data for k in range(len(d) - 199))
    out = []
    for d in data:
        covered = {k + j for k in range(len(d) - 199) if seen[d[k:k + 200]] > 1 for j in range(200)}
        spans = sum(1 for k in covered if k - 1 not in covered)
        out.append((len(d), len(covered), spans, bytes(b for k, b in enumerate(d) if k not in covered)))
    return out


@pytest.mark.parametrize("common, shard", [(1 << 17, 16 << 20), (1 << 17, 2000), (3, 5000)])
def test_removal_equals_listing_all_strings(spark, odd_texts, monkeypatch, common, shard):
    """In one shard and many, and with common anchors spread string by string."""
    monkeypatch.setattr(repeated_text, "COMMON", common)
    monkeypatch.setattr(repeated_text, "SHARD", shard)
    rng = random.Random(4)
    noise = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    passage, short = noise(300), noise(190)
    texts = [*odd_texts, passage, noise(50) + passage[:210] + noise(90), passage[40:260] + noise(30), noise(99) + passage[99:],
             short, short + "x", "z" * 450, noise(400) + short, noise(20) + passage + noise(7) + passage[5:]]
    texts += [noise(30) + passage[k:k + 200 + k % 3] + noise(30) for k in range(0, 90, 7)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("row", F.lit(1)).repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_text.remove_repeats(docs, "doc_id", "text").collect()}
    want = dict(enumerate(plain_removal(texts)))
    assert {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in want.items()}
    assert got == want
    assert repeated_text.remove_repeats(docs.limit(0), "doc_id", "text").count() == 0


@pytest.mark.parametrize("width", [32, 376])
def test_loser_tree_merges_runs_and_knows_what_neighbours_share(width):
    rng = np.random.default_rng(3)
    runs, everything = [], []
    for n in (1, 40, 7, 300, 25):
        strings = (rng.integers(0, 2, (n, width), dtype=np.uint8) * (np.arange(width) > width - 9)).astype(np.uint8)
        ranked = strings[repeated_text.sorted_run(strings)[0]]
        runs.append(repeated_text.front_decoded(*repeated_text.front_coded(ranked), width, iter(range(n))))
        everything += [row.tobytes() for row in ranked]
    out = [(shared, string) for shared, string, _ in repeated_text.LoserTree(runs, width)]
    assert [string for _, string in out] == sorted(everything)
    for (_, a), (shared, b) in zip(out, out[1:]):
        assert shared == next((k for k in range(width) if a[k] != b[k]), width)


def test_anchors_do_not_depend_on_chunks(monkeypatch):
    data = np.random.default_rng(5).integers(97, 101, 9000, dtype=np.uint8)
    ends = np.array([3000, 3100, 9000])
    whole = repeated_text.anchors_of(data, ends)
    monkeypatch.setattr(repeated_text, "CHUNK", 700)
    assert np.array_equal(repeated_text.anchors_of(data, ends), whole)
