"""Manifests against trees that plain Python builds from the same rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from logsift.llm.manifest import build, row_digest, verify


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*fields) -> str:
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Root, and what lies beside each leaf's way on every level."""
    ways, level, places = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for way, place in zip(ways, places):
            low = place // 3 * 3
            way.append((level[low:place], level[place + 1:low + 3]))
        places = [place // 3 for place in places]
        level = [sha("".join(level[k:k + 3])) for k in range(0, len(level), 3)]
    return level[0], ways


def expected(rows: list[tuple]) -> set[tuple]:
    """(id, leaf, subroot, root, folded root, verified) of rows (id, group, text, text now)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, bytes.fromhex(leaf(r[0], r[2])))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([leaf(r[0], r[2]) for r in groups[name]]) for name in names}
    root, top = tree([trees[name][0] for name in names])
    out = []
    for name, above in zip(names, top):
        for row, way in zip(groups[name], trees[name][1]):
            folded = leaf(row[0], row[3])
            for before, after in way + above:
                folded = sha("".join([*before, folded, *after]))
            out.append((row[0], leaf(row[0], row[2]), trees[name][0], root, folded, folded == root))
    return sorted(out, key=str)


def checked(spark, rows):
    """The same through the library; other columns have likely names."""
    df = spark.createDataFrame(rows, "id long, source string, text string, now string").withColumn("tree", F.lit(1)).withColumn("place", F.lit(1))
    df = df.withColumn("digest", row_digest(F.col("id"), F.col("text"))).withColumn("received", row_digest(F.col("id"), F.col("now")))
    columns = [F.lower(F.hex(c)).alias(c) for c in ("leaf", "subroot", "root", "folded")]
    result = verify(build(df, "source", ["id"], keep=("id", "received")), "received", keep=("id",))
    return sorted((tuple(r) for r in result.select("id", *columns, "verified").collect()), key=str)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, "b": 1}, {None: 4, "": 3, "b": 40, "é": 1}])
def test_climb_equals_plain_trees(spark, sizes):
    rows = [(n, name, f"text {n % 5}\n", f"text {n % 5}" + "\n" * (n % 2)) for name, size in sizes.items() for n in range(size)]
    assert checked(spark, rows) == expected(rows)


def test_missing_and_repeated_values(spark):
    rows = [(None, "a", None, None), (None, "a", "", None), (3, "a", "x", "x"), (3, "a", "x", "x"), (3, None, "é" * 70_000, "é" * 70_000)]
    assert checked(spark, rows) == expected(rows)


def test_empty_table(spark):
    assert checked(spark, []) == []
