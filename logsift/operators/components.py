"""Connected components of a link table, by alternating star contraction.

Each round moves every link towards the smallest node around it: first from a node's
larger neighbours, then from its smaller ones.  The links end as stars around the smallest
node of each component.  A round only takes minima per node, which are aggregated before
the shuffle, and joins them back, so a node with very many links needs no task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.sinks.outputs import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``, both longs).

    ``component`` is the smallest node that can be reached.  Links to NULL and from a node
    to itself are ignored; repeated links and either direction are fine.
    """
    links = staged(
        links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    state = _state(links)
    while state[0]:
        links = staged(_small_star(staged(_large_star(links), "links")), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _state(links: DataFrame) -> tuple:
    """Number and order-free hash of the links; equal only if nothing has moved."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Staged, so that the join's sides are both plain shuffles, which Spark can split.
    smallest = staged(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "minima")
    return both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = staged(links.groupBy("a").agg(F.min("b").alias("m")), "minima")
    moved = links.join(smallest, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()
