"""Spans as text, and digests of them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, in the order given, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
