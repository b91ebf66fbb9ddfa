"""Time-windowed error counts, alert thresholds and burst detection.

The grouping key always includes the time bucket, so a hot client is spread
over its windows and partial aggregation collapses its rows in each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions import alert_line
from logsift.functions.patterns import ALERT_TEMPLATE

DEFAULT_KEYS = ("url", "ip")


def window_counts(
    errors: DataFrame,
    time_col: str = "event_time",
    duration: str = "5 seconds",
    slide: str | None = None,
    keys: Sequence[str] = DEFAULT_KEYS,
    weight: str = "weight",
) -> DataFrame:
    """Summed ``weight`` per (window, keys); epoch-aligned, start in, end out.

    Rows whose time is NULL belong to no window.  With ``slide`` the windows
    overlap and each row counts in every window that holds it.
    """
    bucket = F.window(time_col, duration) if slide is None else F.window(time_col, duration, slide)
    counts = errors.groupBy(bucket.alias("window"), *keys).agg(
        F.sum(weight).cast("bigint").alias("error_count")
    )
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *keys,
        "error_count",
    )


def over_threshold(counts: DataFrame, threshold: int = 1) -> DataFrame:
    """Groups whose count is strictly above ``threshold``."""
    return counts.where(F.col("error_count") > threshold)


def with_alert_line(alerts: DataFrame, template: str = ALERT_TEMPLATE) -> DataFrame:
    """Add the alert text, by default [START] ALERTE: COUNT erreurs pour URL par IP."""
    return alerts.withColumn(
        "line", alert_line("window_start", "error_count", "url", "ip", template)
    )


def error_bursts(
    errors: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    seconds: int = 5,
    threshold: int = 5,
    time_col: str = "event_time",
    weight: str = "weight",
) -> DataFrame:
    """Per key and each second s holding an error: errors in seconds s-4..s, if above threshold.

    Each error is sent forward to the ``seconds`` trailing windows it belongs to
    and one hash aggregation sums them; a window only counts if its own second
    has an error.  Unlike a range-framed window function this needs no sort and
    no per-key partition, so a client with a third of all errors is no straggler.
    """
    timed = errors.where(F.col(time_col).isNotNull()).select(
        *keys, F.unix_seconds(F.col(time_col)).alias("_sec"), F.col(weight).alias("_w")
    )
    fanned = timed.select(
        *keys, "_w", F.explode(F.sequence(F.lit(0), F.lit(seconds - 1))).alias("_lag"), "_sec"
    ).select(*keys, "_w", (F.col("_sec") + F.col("_lag")).alias("_end"),
             (F.col("_lag") == 0).alias("_own"))
    summed = fanned.groupBy(*keys, "_end").agg(
        F.sum("_w").cast("bigint").alias("error_count"),
        F.max("_own").alias("_has_error"),
    )
    return summed.where(F.col("_has_error") & (F.col("error_count") > threshold)).select(
        *keys, F.timestamp_seconds("_end").alias("second"), "error_count"
    )
