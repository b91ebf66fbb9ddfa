"""Questions about what came before, answered without one task per key.

A client, a file list or a topic partition can hold a large share of all rows.  Each
function first works inside short stretches, which tasks share out, and then orders only
one row per stretch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def window_end(second: Column, duration: int = 5) -> Column:
    """End of the epoch-aligned window that holds ``second``, in epoch seconds."""
    return second - F.pmod(second, F.lit(duration)) + duration


def newest_before(rows: DataFrame, order: str, value: str, stretch: int,
                  keys: Sequence[str] = ()) -> DataFrame:
    """Add ``newest``: the largest ``value`` of the same ``keys`` at a smaller ``order``.

    ``order`` is a whole number; ``stretch`` of its values are scanned together.  The first
    row of a key has no ``newest``.
    """
    cut = rows.withColumn("_stretch", F.floor(F.col(order) / stretch))
    by = [*keys, "_stretch"]
    inside = Window.partitionBy(*by).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = cut.groupBy(*by).agg(F.max(value).alias("_top")).select(
        *[F.col(c).alias(f"_of_{c}") for c in by], F.max("_top").over(earlier).alias("_before"))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in by]
    return (cut.withColumn("_inside", F.max(value).over(inside)).join(stretches, same)
            .select(*rows.columns, F.greatest("_inside", "_before").alias("newest")))


def counted_before(rows: DataFrame, order: Sequence[str], amount: Column, stretch: Column,
                   keys: Sequence[str]) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over earlier rows of the same ``keys``.

    ``stretch`` numbers the parts, in order, that are summed apart.  Keys must not be NULL.
    """
    cut = rows.withColumn("_stretch", stretch).withColumn("_amount", amount)
    by = [*keys, "_stretch"]
    inside = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = cut.groupBy(*by).agg(F.sum("_amount").alias("_total")).select(
        *by, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    within = F.coalesce(F.sum("_amount").over(inside), F.lit(0))
    return (cut.withColumn("_within", within).join(stretches, by)
            .select(*rows.columns, (F.col("_within") + F.col("_start")).alias("before")))


def _joined(parts: DataFrame, keys: Sequence[str], gap: int, *totals: Column) -> DataFrame:
    """Parts of the same ``keys`` joined where at most ``gap`` lies between end and start."""
    in_order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") - reached > gap, F.lit(True)).cast("int")
    numbered = parts.withColumn("_begins", begins).withColumn(
        "_run", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *totals).drop("_run")


def error_runs(parts: DataFrame, keys: Sequence[str], gap: int, stretch: int) -> DataFrame:
    """Runs of errors, joined where at most ``gap`` lies between them.

    ``parts`` have ``keys``, start, end and error_count.  Single errors and runs found earlier can
    be given together and in any order, as joined runs join again to the same result.
    """
    total = F.sum("error_count").alias("error_count")
    near = parts.withColumn("_stretch", F.floor(F.col("start") / stretch))
    return _joined(_joined(near, (*keys, "_stretch"), gap, total), keys, gap, total).select(
        *keys, "start", "end", "error_count")


def visits(requests: DataFrame, client: str = "ip", gap: int = 1800) -> DataFrame:
    """Requests of each client as visits, split where more than ``gap`` seconds pass.

    A client's requests are first summed per second, then joined within each day, and only
    its visits of a day are put in order over all days.
    """
    failed = F.when(F.col("status") >= 400, F.col("weight")).otherwise(0)
    seconds = requests.groupBy(client, F.unix_seconds("event_time").alias("start")).agg(
        F.sum("weight").alias("requests"), F.sum(failed).alias("errors"))
    parts = seconds.select(client, "start", F.col("start").alias("end"), "requests", "errors",
                           (F.col("errors") > 0).alias("ended_in_error"),
                           F.floor(F.col("start") / DAY_SECONDS).alias("day"))
    totals = (F.sum("requests").alias("requests"), F.sum("errors").alias("errors"),
              F.max_by("ended_in_error", "end").alias("ended_in_error"))
    return _joined(_joined(parts, (client, "day"), gap, *totals), (client,), gap, *totals).select(
        client, F.timestamp_seconds("start").alias("visit_start"), F.timestamp_seconds("end").alias("visit_end"),
        F.col("requests").cast("bigint").alias("requests"), F.col("errors").cast("bigint").alias("errors"),
        "ended_in_error")


def break_ins(events: DataFrame, keys: Sequence[str], order: Sequence[str], refused: int) -> DataFrame:
    """Successes after more than ``refused`` refusals since the one before them.

    ``events`` are the refusals and successes (``success``, ``weight``) of each key; the first
    column of ``order`` is their time.  Returns the keys, the ``order`` columns of the success,
    ``refusals`` and ``first_refusal``.
    """
    time, success = order[0], F.col("success")
    tries = counted_before(events, order, success.cast("int"), F.date_trunc("hour", time), keys)
    ended = tries.groupBy(*keys, "before").agg(
        F.max(F.when(success, F.struct(*order))).alias("_success"),
        F.sum(F.when(~success, F.col("weight"))).cast("bigint").alias("refusals"),
        F.min(F.when(~success, F.col(time))).alias("first_refusal"))
    return ended.where((F.col("refusals") > refused) & F.col("_success").isNotNull()).select(
        *keys, "_success.*", "refusals", "first_refusal")
