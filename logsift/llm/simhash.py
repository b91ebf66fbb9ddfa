r"""SimHash near-duplicates by meet-in-the-middle ball hashing.

A document's words are runs of characters other than space and ``\t`` to ``\r``, with
ASCII letters in lower case.  Every shingle of consecutive words votes with its XXH64 hash
(seed 42) on the 64 bits of the fingerprint; a document with fewer words is one shingle.

Two fingerprints that differ in at most 2r bits have a common variant within r bits of each.
So each distinct fingerprint emits its whole ball of radius r, the variants are shuffled,
and fingerprints that meet at a variant are linked.  All that meet at one variant lie within
2r bits of each other, so linking each to the smallest there keeps every component whole,
without listing the pairs.  A ball of radius 1 has 65 variants, and at most 65 distinct
fingerprints can meet at one, however many documents share them.

Defined cases: a NULL text, or one without words, has fingerprint zero, linked like any
other.  Documents without an id get a fingerprint; their component is that of the documents
with ids that share it, or NULL.  Repeated rows keep their number.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from logsift.llm.tables import staged
from logsift.llm.text_functions import per_text
from logsift.operators.components import connected_components

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

#: Hashes whose bits are counted at a time, so that long texts need little memory.
CHUNK = 1 << 15


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = zip(*(words[k:] for k in range(size)))
    n = len(words) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.dtype(">u8"), n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        votes += np.unpackbits(hashes[at:at + CHUNK].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    def build() -> Callable[[str | None], int]:
        return lambda value: fingerprint_of(value, shingle_words)

    return per_text(build, LongType())(text)


def ball(radius: int) -> list[int]:
    """Signed masks that flip up to ``radius`` of 64 bits."""
    masks = (sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(64), n))
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def near_duplicates(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``fingerprints`` (``id`` and ``fingerprint``, other columns stay) with ``component``, new or replaced.

    ``component`` is the smallest id reachable over links of at most ``max_distance`` bits,
    an even number, because each side covers half of it.  Pass a stored table: it is read
    twice.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: each fingerprint covers half of it")
    # Copies share a fingerprint, so each group of copies is one node from here on.
    nodes = staged(fingerprints.groupBy("fingerprint").agg(F.min("id").alias("node")).filter("node IS NOT NULL"), "nodes")
    masks = F.array(*(F.lit(mask).cast("long") for mask in ball(max_distance // 2)))
    # A variant and its mask give the fingerprint back, and masks compress to almost nothing.
    variants = nodes.select("node", "fingerprint", F.explode(masks).alias("mask")) \
        .select("node", "mask", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    first = F.min(F.struct("node", "mask")).over(Window.partitionBy("variant"))
    # Both fingerprints are the variant with their mask applied, so the masks differ where they do.
    links = variants.withColumn("first", first) \
        .filter(F.col("node") != F.col("first.node")) \
        .filter(F.bit_count(F.col("mask").bitwiseXOR(F.col("first.mask"))) <= max_distance) \
        .select(F.col("node").alias("a"), F.col("first.node").alias("b"))
    components = connected_components(links)
    roots = nodes.join(components, "node", "left") \
        .select("fingerprint", F.coalesce("component", "node").alias("component"))
    return fingerprints.drop("component").join(staged(roots, "components"), "fingerprint", "left")
