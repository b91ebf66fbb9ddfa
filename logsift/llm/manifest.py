"""Merkle manifest of a dataset: proves that a row is unchanged without reading the others.

Every row is a leaf, every group of rows (a source, say) a tree, and the trees' roots are
the leaves of the tree above them.  ``build`` stores the levels as node rows that link to
their parents.  ``climb`` checks digests against them with a recursive query: from each leaf
upwards it appends the siblings it meets and folds the digest in, so only a row with the
stored content arrives at the stored root.

Leaves are numbered by sorted ranges and only ever meet their few siblings, so a group may
hold any share of the rows.

Defined cases: NULL fields are marked as missing, which differs from empty text.  A NULL
group is a group of its own, the first one.  Repeated rows are leaves of their own.  An
empty table has no root.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.tables import staged

#: Nodes that are hashed together.
FANOUT = 3
#: ``monotonically_increasing_id`` keeps the row within its partition in these bits.
ROW_BITS = 33

_AT = "struct<tree: bigint, height: int, place: bigint>"


def digest(content: Column) -> Column:
    """SHA-256 as bytes."""
    return F.unhex(F.sha2(content, 256))


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes and its text, or ``-`` when missing."""
    texts = [field.cast("string") for field in fields]
    return digest(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]))


def node_digest(children: Column) -> Column:
    """Digest of joined child digests, which are hashed as hexadecimal text."""
    return digest(F.lower(F.hex(children)))


def numbered(rows: DataFrame, order: Sequence[str], group: str | None = None) -> DataFrame:
    """Add ``place`` (from 0, in ``order``) within the group, the group's ``size`` and a unique ``row``.

    Rows are sorted in ranges.  Only one row per group and range is put in order as a whole.
    """
    keys = [group] if group else []
    sort = [F.col(c).asc_nulls_first() for c in (*keys, *order)]
    ranged = staged(
        rows.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("row", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("row", ROW_BITS)
    parts = ranged.groupBy(*keys, part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    starts = parts.select(
        *[F.col(k).alias("of") for k in keys], "part",
        (F.sum("n").over(Window.partitionBy(*keys).orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy(*keys)).alias("size"))
    same = [part == F.col("part"), *[F.col(k).eqNullSafe(F.col("of")) for k in keys]]
    return ranged.join(starts, same).select(*rows.columns, "row", (F.col("row") + F.col("shift")).alias("place"), "size")


def _at(tree: Column, height: int, place: Column) -> Column:
    return F.struct(tree.alias("tree"), F.lit(height).alias("height"), place.alias("place"))


def _runs(level: DataFrame, height: int) -> DataFrame:
    """Neighbours of a level that share a parent, with the parent ``up``."""
    run = F.floor(F.col("place") / FANOUT)
    runs = level.where("size > 1").groupBy("tree", "size", run.alias("run")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", "own"))).alias("children"))
    return runs.withColumn("up", _at(F.col("tree"), height, F.col("run")))


def _parents(runs: DataFrame) -> DataFrame:
    joined = F.aggregate("children", F.lit(b""), lambda whole, c: F.concat(whole, c["digest"]))
    return runs.select("tree", F.col("run").alias("place"), F.ceil(F.col("size") / FANOUT).alias("size"),
                       node_digest(joined).alias("digest"), F.col("up").alias("own"))


def _children(runs: DataFrame) -> DataFrame:
    """Node rows: what stands before and after a node in its run, and its parent."""

    def beside(low: Column, high: Column) -> Column:
        part = F.filter("children", lambda c: (c["place"] > low) & (c["place"] < high))
        return F.aggregate(part, F.lit(b""), lambda whole, c: F.concat(whole, c["digest"]))

    ends = F.lit(-1), F.lit(1 << 62)
    nodes = F.transform("children", lambda c: F.struct(
        c["own"].alias("own"), beside(ends[0], c["place"]).alias("before"), beside(c["place"], ends[1]).alias("after")))
    return runs.select("up", F.inline(nodes))


def _grow(level: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level above ``level``, and the root of each tree."""
    runs, roots = [], level.where("size = 1").withColumn("own", _at(F.col("tree"), 0, F.col("place")))
    while not level.where("size > 1").isEmpty():
        runs.append(staged(_runs(level, len(runs) + 1), "runs"))
        level = _parents(runs[-1])
        roots = roots.unionByName(level.where("size = 1"))
    return runs, staged(roots, "roots")


@dataclass
class Manifest:
    """``leaves`` and ``nodes`` link to their parents (``up``); ``roots`` has the root of each group."""

    leaves: DataFrame
    nodes: DataFrame
    roots: DataFrame
    root: bytes | None


def build(rows: DataFrame, group: str, order: Sequence[str], keep: Sequence[str] = ()) -> Manifest:
    """Manifest of ``rows``, which have the column ``digest``; leaves keep the columns ``keep``."""
    spark = rows.sparkSession
    rows = staged(rows.select(F.col(group).alias("group"), *[F.col(c).alias(f"order_{k}") for k, c in enumerate(order)],
                              "digest", F.struct(*keep, F.col("digest").alias("leaf")).alias("kept")), "digests")
    groups = staged(numbered(rows.select("group").distinct(), ["group"]).select(
        F.col("group").alias("name"), F.col("place").alias("tree"), F.col("size").alias("trees")), "groups")
    placed = numbered(rows, [*[f"order_{k}" for k in range(len(order))], "digest"], "group") \
        .join(groups, F.col("group").eqNullSafe(F.col("name"))) \
        .select("tree", "place", "size", "digest", F.struct("row", "tree", "kept").alias("own"))
    level = staged(placed, "leaves")
    runs, roots = _grow(level)
    top = roots.join(groups, "tree").select(
        F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("trees").alias("size"), "digest", "own")
    top_runs, root = _grow(top)
    none = F.lit(None).cast("binary")
    lone = level.where("size = 1").select(_at(F.col("tree"), 0, F.col("place")).alias("up"), "own", none.alias("before"), none.alias("after"))
    leaves = _children(runs[0]).unionByName(lone) if runs else lone
    inner = [_children(r) for r in (*runs[1:], *top_runs)]
    nodes = inner[0] if inner else spark.createDataFrame([], f"up {_AT}, own {_AT}, before binary, after binary")
    for more in inner[1:]:
        nodes = nodes.unionByName(more)
    whole = root.select("digest").first()
    return Manifest(
        staged(leaves.select("own.row", "own.tree", "own.kept.*", "before", "after", "up"), "leaf-nodes"),
        staged(nodes, "nodes"), roots.select("tree", F.col("digest").alias("subroot")), bytes(whole[0]) if whole else None)


@contextmanager
def _any_number_of_rows(spark: SparkSession) -> Iterator[None]:
    """Recursive queries over tables of any size; their depth is bounded by the trees' height."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


CLIMB_SQL = """
WITH RECURSIVE climb (row, step, up, siblings, folded) AS (
  SELECT row, 0, up, concat(before, after),
         CASE WHEN before IS NULL THEN received
              ELSE unhex(sha2(lower(hex(concat(before, received, after))), 256)) END
  FROM {leaves}
  UNION ALL
  SELECT c.row, c.step + 1, n.up, concat(n.before, n.after),
         unhex(sha2(lower(hex(concat(n.before, c.folded, n.after))), 256))
  FROM climb c JOIN {nodes} n ON c.up = n.own
)
SELECT row, step, siblings, folded FROM climb
"""


def climb(manifest: Manifest, received: Column) -> DataFrame:
    """For each leaf: ``row``, the ``siblings`` on its way to the root, and the root ``folded`` from ``received``.

    ``received`` is the digest of the row as it is now, from the columns that the leaves keep.
    """
    spark = manifest.leaves.sparkSession
    leaves = manifest.leaves.select("row", "up", "before", "after", received.alias("received"))
    with _any_number_of_rows(spark):
        steps = staged(spark.sql(CLIMB_SQL, leaves=leaves, nodes=manifest.nodes), "climb")
    way = F.sort_array(F.collect_list(F.struct("step", F.coalesce("siblings", F.lit(b"")).alias("siblings"))))
    return steps.groupBy("row").agg(way.alias("way"), F.max_by("folded", "step").alias("folded")).select(
        "row", F.aggregate("way", F.lit(b""), lambda whole, s: F.concat(whole, s["siblings"])).alias("siblings"), "folded")


def verify(manifest: Manifest, received: str, keep: Sequence[str] = ()) -> DataFrame:
    """Each leaf with its roots, its proof, and whether the column ``received`` leads to the stored root.

    Returns the ``keep`` columns, leaf, subroot, root, siblings, folded and verified.
    """
    root = F.lit(manifest.root).cast("binary")
    return manifest.leaves.join(climb(manifest, F.col(received)), "row").join(manifest.roots, "tree").select(
        *keep, "leaf", "subroot", root.alias("root"), "siblings", "folded", (F.col("folded") == root).alias("verified"))
