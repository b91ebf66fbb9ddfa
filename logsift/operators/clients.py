"""What clients have in common: their networks, their timing, and what they look for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.operators.components import connected_components
from logsift.operators.sequences import DAY_SECONDS, newest_before
from logsift.sinks.outputs import staged

NETWORKS = (32, 24, 16, 8)


def address(ip: Column) -> Column:
    """An IPv4 address as a number; NULL when a part is above 255."""
    parts = [F.split_part(ip, F.lit("."), F.lit(k)).try_cast("long") for k in (1, 2, 3, 4)]
    valid = F.greatest(*parts) <= 255
    for part in parts:
        valid = valid & part.isNotNull()
    return F.when(valid, parts[0] * (1 << 24) + parts[1] * (1 << 16) + parts[2] * (1 << 8) + parts[3])


def _network(number: Column, length: int) -> Column:
    """A network number as its first address and length."""
    first = F.shiftleft(number, 32 - length)
    octets = [F.shiftright(first, shift).bitwiseAND(F.lit(255)).cast("string") for shift in (24, 16, 8, 0)]
    return F.concat(F.concat_ws(".", *octets), F.lit(f"/{length}"))


def heavy_networks(errors: DataFrame, share: int = 100) -> DataFrame:
    """Networks with at least one in ``share`` errors, not counting those that smaller ones explain.

    ``errors`` has ``address`` and ``weight``.  Each level is summed up from the one below, so
    only single addresses are read from all errors.
    """
    level = staged(errors.groupBy(F.col("address").alias("number")).agg(F.sum("weight").cast("long").alias("errors"))
                   .select("number", "errors", F.col("errors").alias("own_errors"), F.lit(1).cast("long").alias("clients")), "addresses")
    total, listed = level.agg(F.coalesce(F.sum("errors"), F.lit(0))).first()[0], []
    for above, length in enumerate(NETWORKS):
        if above:
            level = level.groupBy(F.shiftright("number", NETWORKS[above - 1] - length).alias("number")).agg(
                *[F.sum(c).cast("long").alias(c) for c in ("errors", "own_errors", "clients")])
        heavy = F.col("own_errors") * share >= total
        listed.append(level.where(heavy).select(_network(F.col("number"), length).alias("network"), "errors", "own_errors", "clients"))
        level = level.withColumn("own_errors", F.when(heavy, 0).otherwise(F.col("own_errors")))
    networks = listed[0]
    for more in listed[1:]:
        networks = networks.unionByName(more)
    return networks


def regular_gaps(requests: DataFrame, least: int = 10, slowest: int = 10) -> DataFrame:
    """How regularly each client requests each URL, given its distinct seconds (``ip``, ``url``, ``second``).

    Gaps are counted by length.  As they add up to the time covered, a client has few different
    ones: under 8,000 in a year.
    """
    steps = newest_before(requests, "second", "second", DAY_SECONDS, ("ip", "url")).where("newest IS NOT NULL")
    counted = steps.groupBy("ip", "url", (F.col("second") - F.col("newest")).alias("gap")).agg(F.count("*").alias("n"))
    clients = counted.groupBy("ip", "url").agg(
        F.sum("n").alias("gaps"), F.percentile("gap", F.lit(0.5), F.col("n")).alias("period"), F.collect_list(F.struct("gap", "n")).alias("counts")
    ).where(F.col("gaps") >= least)
    near = F.filter("counts", lambda c: F.abs(c["gap"] - F.col("period")) * 10 <= F.col("period"))
    regular = F.aggregate(near, F.lit(0).cast("long"), lambda total, c: total + c["n"])
    return clients.withColumn("regular", regular).select(
        "ip", "url", "gaps", "period", (F.col("regular") / F.col("gaps")).alias("regular_share"),
        ((F.col("period") >= slowest) & (F.col("regular") * 5 >= F.col("gaps") * 4)).alias("on_timer"))


#: Minima of so many hashes stand for a set; sets with equal minima in one of the bands are compared.
BANDS, ROWS = 16, 5


def alike_sets(sets: DataFrame, least: int = 3) -> DataFrame:
    """Groups of owners with nearly the same items: ``owner``, ``size`` and ``group_id``.

    ``sets`` has distinct (``owner``, ``item``) pairs.  Two sets are alike when they share four
    fifths of their items, and chains of alike sets form a group.  Equal sets are one from the
    start.  MinHash bands find candidates (99.8 % of pairs just alike, nearly all others), and
    their items are counted before they are joined.  In each band sets are first compared with
    one of them only; then those that are still apart are compared with each other, so a large
    group of near copies never becomes a list of pairs.
    """
    item = F.xxhash64("item")
    minima = [F.min(F.xxhash64(F.lit(k), "item")).alias(f"m{k}") for k in range(BANDS * ROWS)]
    owners = staged(sets.groupBy("owner").agg(
        F.count("*").alias("size"), F.bit_xor(item).alias("xor"), F.bit_xor(F.xxhash64("item", F.lit("again"))).alias("again"),
        *minima).where(F.col("size") >= least), "signatures")
    bands = F.array(*[F.xxhash64(F.lit(b), *[f"m{b * ROWS + r}" for r in range(ROWS)]) for b in range(BANDS)])
    kinds = staged(owners.groupBy("size", "xor", "again").agg(
        F.min("owner").alias("first"), F.count("*").alias("owners"), F.any_value(bands).alias("bands"))
        .withColumn("id", F.monotonically_increasing_id()), "kinds")
    items = staged(sets.join(kinds.select(F.col("first").alias("owner"), "id"), "owner").select("id", "item"), "items")
    banded = staged(kinds.select("id", "size", F.explode("bands").alias("band")), "bands")

    def alike(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b, both sizes together) that share enough items."""
        pairs = staged(pairs.where("5 * least(size_a, size_b) >= 4 * greatest(size_a, size_b)")
                       .select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes")).distinct(), "pairs")
        left = pairs.join(items.withColumnRenamed("id", "a"), "a")
        shared = left.join(items.withColumnRenamed("id", "b"), ["b", "item"]).groupBy("a", "b", "sizes").agg(F.count("*").alias("shared"))
        # shared / (sizes - shared) >= 4 / 5
        return shared.where("9 * shared >= 4 * sizes").select("a", "b")

    leaders = banded.groupBy("band").agg(F.min(F.struct(F.xxhash64("band", "id"), "id", "size")).alias("leader"))
    near = staged(alike(banded.join(leaders, "band").where("id != leader.id").select(
        F.col("leader.id").alias("a"), F.col("id").alias("b"), F.col("leader.size").alias("size_a"), F.col("size").alias("size_b"))), "links")
    joined = connected_components(near).withColumnRenamed("node", "id")
    apart = staged(banded.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id")), "components")
    split = apart.groupBy("band").agg((F.min("component") < F.max("component")).alias("split")).where("split").select("band")
    still = staged(apart.join(split, "band", "left_semi"), "apart")
    sides = [still.select("band", F.col("id").alias(s), F.col("size").alias(f"size_{s}"), F.col("component").alias(f"of_{s}")) for s in "ab"]
    rest = alike(sides[0].join(sides[1], "band").where("of_a < of_b"))
    groups = connected_components(near.unionByName(rest)).withColumnRenamed("node", "id")
    known = kinds.join(groups, "id", "left").select(
        "size", "xor", "again", "owners", F.coalesce("component", "id").alias("component"))
    whole = known.groupBy("component").agg(F.sum("owners").alias("members"))
    return owners.join(known, ["size", "xor", "again"]).join(whole, "component").where("members > 1").select(
        "owner", "size", F.hex("component").alias("group_id"), "members")
