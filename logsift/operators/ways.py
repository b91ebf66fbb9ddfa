"""Frequent ways through the site that end in an error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.operators.sequences import DAY_SECONDS, newest_before, visits
from logsift.sinks.outputs import staged

VISIT = ("ip", "visit")


def with_visit(requests: DataFrame) -> DataFrame:
    """Add ``visit``: the second in which the request's visit began."""
    requests = staged(requests, "dated-requests")
    # A visit's start sorts before the requests of the same second.
    starts = visits(requests).select("ip", F.unix_seconds("visit_start").alias("start")).withColumn("order", F.col("start") * 2)
    dated = requests.withColumn("order", F.unix_seconds("event_time") * 2 + 1)
    both = dated.unionByName(starts, allowMissingColumns=True)
    return newest_before(both, "order", "start", 2 * DAY_SECONDS, ("ip",)).where("start IS NULL").select(
        *requests.columns, F.col("newest").alias("visit"))


def ways_to_errors(requests: DataFrame, order: Sequence[str], longest: int = 3, share: int = 1000) -> DataFrame:
    """Pages passed in order before a visit's first error, with others between them allowed.

    ``requests`` has ip, visit, page and status.  Returns ``path`` (pages and the error's page),
    ``visits`` that took it, and ``lead_visits``: all visits that passed its pages before any
    error.  Ways are listed from two visits and one in ``share`` of the visits with an error.

    Ways grow page by page, and only frequent ones grow further.  A visit is known by the
    earliest place where it has completed a way, so a long visit is never held as a whole.
    """
    placed = staged(requests.select(*order, *VISIT, "page", (F.col("status") >= 400).alias("failed"))
                    .repartitionByRange(*order).sortWithinPartitions(*order)
                    .select(*VISIT, "page", "failed", F.monotonically_increasing_id().alias("place")), "places")
    errors = staged(placed.where("failed").groupBy(*VISIT).agg(F.min(F.struct("place", "page")).alias("first"))
                    .select(*VISIT, F.col("first.place").alias("error_place"), F.col("first.page").alias("error_page")), "first-errors")
    lead = staged(placed.join(errors, [*VISIT], "left").where("error_place IS NULL OR place < error_place")
                  .select(*VISIT, "page", "place", "error_page"), "leads")
    least = max(2, -(-errors.count() // share))

    found, known, single = [], lead.groupBy(*VISIT, "page", "error_page").agg(F.min("place").alias("place")) \
        .select(*VISIT, F.col("page").alias("way"), "error_page", "place"), None
    for length in range(1, longest + 1):
        known = staged(known, "ways")
        passed = known.groupBy("way").agg(F.count("*").alias("lead_visits"))
        frequent = staged(known.where("error_page IS NOT NULL").groupBy("way", "error_page").agg(F.count("*").alias("visits"))
                          .where(F.col("visits") >= least), "frequent")
        found.append(frequent.join(passed, "way").select(F.concat_ws(" > ", "way", "error_page").alias("path"), "visits", "lead_visits"))
        if length == longest:
            break
        single = frequent.select(F.col("way").alias("page"), "error_page") if single is None else single
        growing = staged(frequent.select("way", "error_page").join(single, "error_page").select("way", "page").distinct(), "growing")
        # Every visit counts for lead_visits, so ways grow in visits without an error too.
        later = known.join(growing, "way").join(lead.select(*VISIT, "page", F.col("place").alias("next")), [*VISIT, "page"])
        known = later.where("next > place").groupBy(*VISIT, F.concat_ws(" > ", "way", "page").alias("way"), "error_page").agg(
            F.min("next").alias("place"))
    paths = found[0]
    for more in found[1:]:
        paths = paths.unionByName(more)
    return paths
