import random

import pytest
import xxhash
from pyspark.sql import functions as F

from logsift.llm import simhash
from logsift.operators.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + size]), 42) for k in range(len(words) - size + 1)]
    value = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_components(nodes, linked):
    """Smallest reachable node, by walking all pairs."""
    label = {node: node for node in nodes}
    moved = True
    while moved:
        moved = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[b] > label[a]:
                    label[b], moved = label[a], True
    return label


def test_fingerprints_equal_a_plain_vote(odd_texts):
    for text in odd_texts:
        assert simhash.fingerprint_of(text) == plain_fingerprint(text)


def test_components_equal_all_pairs(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = []
    for centre in centres:
        value = centre
        for _ in range(rng.randrange(1, 9)):
            prints.append(value)
            for _ in range(rng.randrange(0, 4)):
                value ^= 1 << rng.randrange(64)
    prints += prints[:5] + [0, 0, 1 << 63, 3 << 62, 7 << 61]
    rng.shuffle(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame(list(enumerate(signed)), "id long, fingerprint long")
    got = {r.id: r.component for r in simhash.near_duplicates(df).collect()}
    want = plain_components(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert got == want


def test_odd_rows_keep_their_number(spark, odd_docs):
    prints = odd_docs.select(F.col("doc_id").alias("id"), simhash.fingerprint(F.col("text")).alias("fingerprint"), "kept")
    rows = simhash.near_duplicates(prints).collect()
    assert len(rows) == odd_docs.count()
    assert {r.component for r in rows if r.fingerprint == 0} == {0}
    assert simhash.near_duplicates(prints.limit(0)).count() == 0


def test_odd_distances_are_refused(spark):
    with pytest.raises(ValueError):
        simhash.near_duplicates(spark.createDataFrame([(1, 2)], "id long, fingerprint long"), 3)


def test_long_chains_and_hubs_collapse(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    hub = [(7, k) for k in range(200, 260)] + [(3, 7), (7, 7), (None, 7), (3, 7)]
    rows = connected_components(spark.createDataFrame(chain + hub, "a long, b long")).collect()
    label = {r.node: r.component for r in rows}
    assert len(rows) == len(label) == 61 + 62
    assert {label[k] for k in range(100, 161)} == {100}
    assert {label[k] for k in [7, *range(200, 260)]} == {3}
