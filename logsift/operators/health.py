"""Hourly summaries that answer questions about any range of hours.

An hour is one row, whatever its traffic: the number of requests, a theta sketch of the clients
that failed and a KLL sketch of the response sizes.  Both sketches merge without losing accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Theta sketch with 2^15 entries: a standard error of 0.6 %.  KLL with k = 800: ranks within 0.5 %.
CLIENT_BITS, SIZE_K = 15, 800


def hourly_summaries(requests: DataFrame) -> DataFrame:
    """One row per hour of ``event_time``: hour, requests, failing and sizes (sketches)."""
    failing = F.when(F.col("status") >= 400, F.col("ip"))
    return requests.groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.sum("weight").cast("long").alias("requests"),
        F.theta_sketch_agg(failing, CLIENT_BITS).alias("failing"),
        F.kll_sketch_agg_bigint("size", SIZE_K).alias("sizes"))


def merged_summaries() -> list[Column]:
    """Aggregates that join the summaries of several hours."""
    return [F.sum("requests").alias("requests"), F.theta_union_agg("failing", CLIENT_BITS).alias("failing"),
            F.kll_merge_agg_bigint("sizes", SIZE_K).alias("sizes")]


def health_figures() -> list[Column]:
    """What a summary says: requests, failing_clients, median_size and p95_size."""
    def quantile(q: float) -> Column:
        return F.when(F.kll_sketch_get_n_bigint("sizes") > 0, F.kll_sketch_get_quantile_bigint("sizes", F.lit(q)))

    return [F.col("requests"), F.theta_sketch_estimate("failing").alias("failing_clients"),
            quantile(0.5).alias("median_size"), quantile(0.95).alias("p95_size")]


def health_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """The figures of the hours from ``first`` to ``last`` (both included) as one row."""
    hours = summaries.where(F.col("hour").between(F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp")))
    return hours.agg(*merged_summaries()).select(*health_figures())


def trailing_health(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """For each hour with requests, the figures of the ``hours`` that end with it."""
    ends = F.sequence("hour", F.col("hour") + F.make_interval(hours=F.lit(hours - 1)), F.expr("INTERVAL 1 HOUR"))
    reached = summaries.withColumn("hour_start", F.explode(ends)).groupBy("hour_start").agg(*merged_summaries())
    busy = summaries.select(F.col("hour").alias("hour_start"))
    return reached.join(busy, "hour_start", "left_semi").select("hour_start", *health_figures())
