"""Reports over the access-log lines: what fails, since when, for whom, and what is missing.

Every job takes the folder that holds the landed tables.  Lines that were ingested twice (equal
in file name and line number) count once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators import parse_requests
from logsift.operators.clients import address, alike_sets, heavy_networks, regular_gaps
from logsift.operators.health import hourly_summaries, trailing_health
from logsift.operators.pages import error_levels, page_patterns, url_path
from logsift.operators.ways import ways_to_errors, with_visit
from logsift.plans.access import KEY, access_lines
from logsift.plans.kafka import records
from logsift.session import run_dir, use_utc
from logsift.sinks.outputs import staged, write_table
from logsift.sources.files import ANY_AGE
from logsift.sources.kafka import topic_records
from logsift.streaming.error_report import read_error_report, start_error_report


def _parsed(f: dict[str, Column]) -> Column:
    return f["parsed"]


def _timed(f: dict[str, Column]) -> Column:
    return f["parsed"] & f["event_time"].isNotNull()


def _failed(f: dict[str, Column]) -> Column:
    return f["parsed"] & (f["status"] >= 400)


def distinct_requests(spark: SparkSession, tables_dir: str, fields: Sequence[str],
                      where: Callable[[dict[str, Column]], Column] = _parsed) -> DataFrame:
    """Requests with the given ``fields`` and weight, without lines that were ingested again."""
    lines = parse_requests(access_lines(spark, tables_dir), "value", keep=KEY, where=where, fields=fields)
    return lines.select(*KEY, *fields, "weight").distinct()


def url_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page patterns behind the URLs, each with its number of URLs and its error frequency."""
    requests = distinct_requests(spark, tables_dir, ("url", "status"))
    failed = F.when(F.col("status") >= 400, F.col("weight")).otherwise(0)
    paths = staged(requests.groupBy(url_path(F.col("url")).alias("path")).agg(
        F.sum("weight").alias("requests"), F.sum(failed).alias("errors")), "path-counts")
    counts = [F.count("*").alias("urls"), *[F.sum(c).cast("long").alias(c) for c in ("requests", "errors")]]
    return paths.join(page_patterns(paths), "path").groupBy("pattern").agg(*counts).withColumn(
        "error_rate", F.col("errors") / F.col("requests"))


def page_error_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of hours in which a page fails for a steady share of its clients."""
    lines = parse_requests(access_lines(spark, tables_dir), "value", where=_parsed, fields=("url", "event_time", "ip", "status"))
    # Undated requests have no hour, but their paths count for the patterns.
    clients = staged(lines.groupBy(
        url_path(F.col("url")).alias("path"), F.date_trunc("hour", "event_time").alias("hour"), "ip").agg(
        F.max((F.col("status") >= 400).cast("int")).alias("failed")), "path-clients")
    patterns = page_patterns(clients.select("path").distinct())
    hours = clients.where("hour IS NOT NULL").join(patterns, "path") \
        .groupBy(F.col("pattern").alias("page"), "hour", "ip").agg(F.max("failed").alias("failed")) \
        .groupBy("page", "hour").agg(F.count("*").alias("clients"), F.sum("failed").alias("failing"))
    return error_levels(hours)


def error_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ways of up to three pages that customers took before they met an error on a page."""
    timed = distinct_requests(spark, tables_dir, ("ip", "url", "event_time", "status"), _parsed)
    requests = staged(timed.withColumn("path", url_path(F.col("url"))).drop("url"), "requests")
    patterns = page_patterns(requests.select("path").distinct())
    pages = requests.where("event_time IS NOT NULL").join(patterns, "path").withColumnRenamed("pattern", "page").drop("path")
    return ways_to_errors(with_visit(pages), ("event_time", *KEY))


def failing_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks behind at least 1 % of all errors, without what smaller listed ones explain."""
    errors = distinct_requests(spark, tables_dir, ("ip", "status"), _failed)
    return heavy_networks(errors.select(address(F.col("ip")).alias("address"), "weight").where("address IS NOT NULL"))


def timed_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How regularly clients request a URL, and which of them are on a timer."""
    timed = parse_requests(access_lines(spark, tables_dir), "value", where=_timed, fields=("ip", "url", "event_time"))
    return regular_gaps(timed.select("ip", "url", F.unix_seconds("event_time").alias("second")).distinct())


def scan_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of clients that fail on nearly the same URLs, as scans spread over many addresses do."""
    failed = parse_requests(access_lines(spark, tables_dir), "value", where=_failed, fields=("ip", "url"))
    sets = staged(failed.select(F.col("ip").alias("owner"), F.col("url").alias("item")).distinct(), "failed-urls")
    return alike_sets(sets).select(F.col("owner").alias("ip"), "group_id", F.col("size").alias("urls"), F.col("members").alias("clients"))


def trailing_day_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, failing clients and response sizes of the day that ends with each hour.

    Hourly summaries are stored first; the figures come from them alone.
    """
    requests = distinct_requests(spark, tables_dir, ("ip", "event_time", "status", "size"), _timed)
    return trailing_health(write_table(hourly_summaries(requests), f"{run_dir(spark, 'health')}/hours"))


def undelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that stand in the log files more often than in the log topic, byte for byte."""
    lines = access_lines(spark, tables_dir).select(*KEY, "value").distinct().select(
        F.col("value").cast("binary").alias("line"), F.lit(1).alias("lines"), F.lit(0).alias("records"))
    sent = topic_records(records(spark, tables_dir)).select(
        F.col("value").alias("line"), F.lit(0).alias("lines"), F.lit(1).alias("records")).where("line IS NOT NULL")
    counted = lines.unionByName(sent).groupBy("line").agg(*[F.sum(c).cast("long").alias(c) for c in ("lines", "records")])
    return counted.where("lines > records").select(
        F.col("line").cast("string").alias("value"), "lines", "records", (F.col("lines") - F.col("records")).alias("missing"))


def daily_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors and clients by day, with all subtotals by hour, server, section and status class.

    The landed lines are read as a stream, and each batch updates the days that it brings errors of.
    """
    use_utc(spark)
    folder = run_dir(spark, "error-report")
    path = f"{tables_dir.rstrip('/')}/access_lines.parque[t]"
    schema = access_lines(spark, tables_dir).schema
    lines = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE).parquet(path)
    start_error_report(lines, folder, f"{folder}/checkpoint", available_now=True).awaitTermination()
    return read_error_report(spark, folder)


__all__ = [
    "daily_error_report",
    "error_paths",
    "failing_networks",
    "page_error_levels",
    "scan_groups",
    "timed_clients",
    "trailing_day_health",
    "undelivered_lines",
    "url_templates",
]
