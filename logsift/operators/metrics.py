"""Totals and rates over request records.

Every aggregate here is algebraic (counts and sums), so Spark computes a
partial aggregate in each task before the shuffle: a client or URL that holds a
third of all rows still sends one partial row per task, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _flag(c) -> F.Column:
    return F.when(c, F.lit(1)).otherwise(F.lit(0))


def error_total(statuses: DataFrame, min_status: int = 400, name: str = "error_count") -> DataFrame:
    """One row: how many rows have ``status`` >= ``min_status`` (0 when none)."""
    return statuses.agg(
        F.coalesce(F.sum(_flag(F.col("status") >= min_status)), F.lit(0)).cast("bigint").alias(name)
    )


def weighted_error_total(requests: DataFrame, min_status: int = 400) -> DataFrame:
    """One row: parsed error lines and the requests they stand for."""
    is_error = F.col("parsed") & (F.col("status") >= min_status)
    return requests.agg(
        F.coalesce(F.sum(_flag(is_error)), F.lit(0)).cast("bigint").alias("error_lines"),
        F.coalesce(F.sum(F.when(is_error, F.col("weight")).otherwise(0)), F.lit(0))
        .cast("bigint").alias("errors"),
    )


def error_frequency(requests: DataFrame, keys: Sequence[str], min_status: int = 400) -> DataFrame:
    """Per key: weighted requests, weighted errors and their ratio, over parsed rows."""
    parsed = requests.where(F.col("parsed"))
    is_error = F.col("status") >= min_status
    counts = parsed.groupBy(*keys).agg(
        F.sum("weight").cast("bigint").alias("requests"),
        F.sum(F.when(is_error, F.col("weight")).otherwise(0)).cast("bigint").alias("errors"),
    )
    return counts.withColumn("error_rate", F.col("errors") / F.col("requests"))


def parse_quality(requests: DataFrame, key: str = "file_name") -> DataFrame:
    """Per file: lines read, parsed, wrapped as repeats, parsed without a time, requests."""
    parsed = F.col("parsed")
    return requests.groupBy(key).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(_flag(parsed)).cast("bigint").alias("parsed"),
        F.sum(_flag(F.col("wrapper"))).cast("bigint").alias("wrappers"),
        F.sum(_flag(parsed & F.col("event_time").isNull())).cast("bigint").alias("undated"),
        F.sum(F.when(parsed, F.col("weight")).otherwise(0)).cast("bigint").alias("requests"),
    )
