"""Pages behind URLs, and how their error level changes over time."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.sinks.outputs import staged


def url_path(url: Column) -> Column:
    """A URL before its query string."""
    return F.substring_index(url, "?", 1)


def _after(text: Column, head: Column) -> Column:
    """What follows ``head`` and a slash in ``text``; NULL when nothing does."""
    return F.when(F.length(text) > F.length(head), F.substring(text, F.length(head) + 2, F.length(text)))


def page_patterns(paths: DataFrame, most: int = 20, fixed: int = 2) -> DataFrame:
    """The page ``pattern`` of each distinct ``path``, with ``*`` for parts that vary.

    Paths form a tree, level by level.  Where more than ``most`` different parts follow the same
    pattern they become one branch.  The first ``fixed`` parts stay as they are.  Only branches
    with more than ``most`` paths are followed further down, so a deep path costs no extra
    rounds of its own.
    """
    start = F.substring_index("path", "/", fixed)
    level = staged(paths.select("path", start.alias("pattern"), _after(F.col("path"), start).alias("rest")), "paths")
    found = []
    while True:
        found.append(level.where("rest IS NULL").select("path", "pattern"))
        part = F.substring_index("rest", "/", 1)
        going_on = level.where("rest IS NOT NULL").withColumn("part", part)
        branches = staged(
            going_on.groupBy("pattern", "part").agg(F.count("*").alias("n")).groupBy("pattern").agg(
                F.count("*").alias("parts"), F.sum("n").alias("paths")).withColumnRenamed("pattern", "of"), "branches")
        if branches.isEmpty():
            break
        followed = going_on.join(branches, F.col("pattern") == F.col("of"))
        whole = F.concat_ws("/", "pattern", "rest")
        found.append(followed.where(F.col("paths") <= most).select("path", whole.alias("pattern")))
        step = F.when(F.col("parts") > most, "*").otherwise(F.col("part"))
        level = staged(followed.where(F.col("paths") > most).select(
            "path", F.concat_ws("/", "pattern", step).alias("pattern"), _after(F.col("rest"), F.col("part")).alias("rest")), "paths")
    patterns = found[0]
    for more in found[1:]:
        patterns = patterns.unionByName(more)
    return staged(patterns, "patterns")


def steady_stretches(clients: Sequence[int], failing: Sequence[int]) -> list[tuple[int, int]]:
    """First and last place of each stretch with a steady share of failing clients.

    A stretch is split where the running sum of failing clients strays furthest from the
    stretch's own share, if that is more than two standard deviations' worth.
    """
    n, e = (np.concatenate([[0], np.cumsum(np.array(c, object))]) for c in (clients, failing))
    if n[-1] * max(e[-1], 1) < 1 << 62:
        n, e = n.astype(np.int64), e.astype(np.int64)
    steady, unsure = [], [(0, len(clients))]
    while unsure:
        low, high = unsure.pop()
        total, errors = int(n[high] - n[low]), int(e[high] - e[low])
        strays = abs(total * (e[low + 1:high + 1] - e[low]) - errors * (n[low + 1:high + 1] - n[low]))
        at = int(np.argmax(strays))
        if int(strays[at]) ** 2 > 4 * total * errors * (total - errors):
            unsure += [(low, low + at + 1), (low + at + 1, high)]
        else:
            steady.append((low, high - 1))
    return sorted(steady)


LEVELS = "page string, first_hour timestamp, last_hour timestamp, client_hours long, failing long, error_share double"


def error_levels(hours: DataFrame) -> DataFrame:
    """Stretches of ``hour`` with a steady share of ``failing`` among ``clients``, for each ``page``.

    A page has one row per hour, however many requests it gets.
    """

    def levels(page: pd.DataFrame) -> pd.DataFrame:
        page = page.sort_values("hour", ignore_index=True)
        clients, failing = page["clients"].tolist(), page["failing"].tolist()
        rows = []
        for low, high in steady_stretches(clients, failing):
            total, errors = sum(clients[low:high + 1]), sum(failing[low:high + 1])
            rows.append((page["page"][0], page["hour"][low], page["hour"][high], total, errors, errors / total))
        return pd.DataFrame(rows, columns=["page", "first_hour", "last_hour", "client_hours", "failing", "error_share"])

    return hours.groupBy("page").applyInPandas(levels, LEVELS)
