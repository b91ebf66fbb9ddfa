"""Batch jobs over the servers' access-log lines.

Every job takes the folder that holds the landed tables (``access_lines``:
file_name, line_no, file_mtime, value -- one row per line read from a log file)
and returns a DataFrame.  Jobs that keep their result write it under the
session's shared folder first and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions import EXACT, LEGACY, combined_line, get_status, short_line
from logsift.operators import (
    error_bursts as bursts,
    error_frequency,
    expand_repeats as fan_out,
    normalize_repeats,
    over_threshold,
    parse_errors,
    parse_quality,
    parse_requests,
    request_triples as triples,
    weighted_error_total as weighted_totals,
    window_counts as counts,
)
from logsift.operators.sequences import DAY_SECONDS, newest_before, visits, window_end
from logsift.plans.pipelines import (
    WINDOW_COUNT_COLUMNS,
    alerts,
    frequency_columns,
    get_error_count,
)
from logsift.session import run_dir, use_utc
from logsift.sinks import write_table
from logsift.sources import LINE_SEP, read_table, spread

KEY = ("file_name", "line_no")
REQUEST_COLUMNS = ("ip", "event_time", "method", "url", "status", "size", "referer",
                   "user_agent", "parsed", "weight")


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The access_lines table, with the session reading and writing times in UTC."""
    use_utc(spark)
    return spread(read_table(spark, tables_dir, "access_lines"))


def _requests(spark: SparkSession, tables_dir: str, mode: str = EXACT) -> DataFrame:
    return parse_requests(access_lines(spark, tables_dir), "value", mode, keep=KEY)


def _errors(spark: SparkSession, tables_dir: str, mode: str = EXACT,
            fields: tuple[str, ...] = ("ip", "event_time", "url", "status")) -> DataFrame:
    return parse_errors(access_lines(spark, tables_dir), "value", mode, keep=KEY, fields=fields)


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line as a request record with its weight and parsed flag, written to a table."""
    records = _requests(spark, tables_dir).select(*KEY, *REQUEST_COLUMNS)
    return write_table(records, f"{run_dir(spark, 'requests')}/requests")


def normalize_repeat_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat weight and read line (wrapper as prefix, space, body) per line."""
    return normalize_repeats(access_lines(spark, tables_dir)).select(*KEY, "weight", "line")


def unwrap_repeats_body_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``normalize_repeat_lines`` but a wrapper reads as its body alone."""
    lines = normalize_repeats(access_lines(spark, tables_dir), keep_prefix=False)
    return lines.select(*KEY, "weight", "line")


def expand_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request a line stands for."""
    return fan_out(normalize_repeats(access_lines(spark, tables_dir)).select(*KEY, "weight", "line")
                   ).select(*KEY, "line")


def expand_repeats_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fan-out with the one-short repeat count."""
    lines = normalize_repeats(access_lines(spark, tables_dir), mode=LEGACY)
    return fan_out(lines.select(*KEY, "weight", "line")).select(*KEY, "line")


def get_status_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line, the status of a GET over HTTP/1.1, else 0."""
    return access_lines(spark, tables_dir).select(*KEY, get_status("value").alias("status"))


def request_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line, (ip, url, status) or ("", "", 0) when it does not parse."""
    return triples(_requests(spark, tables_dir), keep=KEY)


def unparsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the parser rejects, written to a quarantine table."""
    lines = access_lines(spark, tables_dir)
    rejected = parse_requests(lines, "value", keep=(*KEY, "value"),
                              where=lambda f: ~f["parsed"], fields=())
    return write_table(rejected.select(*KEY, "value"), f"{run_dir(spark, 'quarantine')}/lines")


def error_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests with status >= 400, with their weights."""
    fields = ("ip", "event_time", "method", "url", "status")
    return _errors(spark, tables_dir, fields=fields).select(*KEY, *fields, "weight")


def error_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of lines with GET-over-HTTP/1.1 status >= 400 (wrappers count once)."""
    return get_error_count(access_lines(spark, tables_dir))


def weighted_error_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed error lines and the requests they stand for."""
    return weighted_totals(_errors(spark, tables_dir, fields=("status",)))


def window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error weight per 5-second window of request time, url and ip."""
    return counts(_errors(spark, tables_dir)).select(*WINDOW_COUNT_COLUMNS)


def _alerts(spark: SparkSession, tables_dir: str, threshold: int, mode: str) -> DataFrame:
    return alerts(_errors(spark, tables_dir, mode), threshold)


def _write_alerts(spark: SparkSession, rows: DataFrame, job: str) -> DataFrame:
    """Write alert rows and their text lines to an alert folder; return the rows."""
    folder = run_dir(spark, job)
    written = write_table(rows, f"{folder}/alerts")
    written.select("line").write.option("lineSep", LINE_SEP).text(f"{folder}/lines")
    return written


def file_error_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients with more than one error on one URL in a 5-second window of request time."""
    return _write_alerts(spark, _alerts(spark, tables_dir, 1, EXACT), "file_alerts")


def file_error_alerts_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file alerts with the one-short repeat count."""
    return _write_alerts(spark, _alerts(spark, tables_dir, 1, LEGACY), "file_alerts_legacy")


def error_alerts_readme_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file alerts under the documented rule: more than five errors."""
    return _alerts(spark, tables_dir, 5, EXACT)


def ip_window_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients with more than one error across all URLs in a 5-second window."""
    per_ip = counts(_errors(spark, tables_dir), keys=("ip",))
    return over_threshold(per_ip, 1).select("window_start", "window_end", "ip", "error_count")


def error_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """More than five errors per (url, ip) within seconds s-4..s, for each error second s."""
    return bursts(_errors(spark, tables_dir))


def _frequency(spark: SparkSession, tables_dir: str, keys: tuple[str, ...]) -> DataFrame:
    requests = parse_requests(access_lines(spark, tables_dir), "value", keep=KEY,
                              where=lambda f: f["parsed"], fields=(*keys, "status"))
    return error_frequency(requests, keys).select(*frequency_columns(keys))


def error_frequency_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors and error rate per client address."""
    return _frequency(spark, tables_dir, ("ip",))


def error_frequency_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors and error rate per raw URL."""
    return _frequency(spark, tables_dir, ("url",))


def error_frequency_ip_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors and error rate per (client, URL) pair."""
    return _frequency(spark, tables_dir, ("ip", "url"))


def error_rate_per_server_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors and error rate per server (the log file's folder) and hour of request time.

    Only parsed lines with a usable time count; repeat weights apply.
    """
    requests = parse_requests(access_lines(spark, tables_dir), "value", keep=("file_name",),
                              where=lambda f: f["parsed"] & f["event_time"].isNotNull(),
                              fields=("event_time", "status"))
    keyed = requests.select(
        F.try_element_at(F.split("file_name", "/"), F.lit(-2)).alias("server"),
        F.date_trunc("hour", "event_time").alias("hour"),
        "parsed", "status", "weight",
    )
    return error_frequency(keyed, ("server", "hour")).select(*frequency_columns(("server", "hour")))


def late_lines_per_file(spark: SparkSession, tables_dir: str, delay_seconds: int = 10) -> DataFrame:
    """Per log file, the error lines an event-time watermark would drop if the files were streamed.

    Files arrive one at a time in file_mtime order.  Only errors are counted in
    windows, so only they move the watermark, which follows the newest error of all files
    modified strictly earlier by ``delay_seconds``.  An error is late when its 5-second
    window ends at or before the watermark.  Counts: error_lines, late_lines and
    late_requests (weighted), for files with errors.  This sizes the watermark of the file
    alert stream.
    """
    errors = parse_requests(access_lines(spark, tables_dir), "value", keep=("file_name", "file_mtime"),
                            where=lambda f: (f["status"] >= 400) & f["event_time"].isNotNull(),
                            fields=("event_time",))
    second = F.unix_seconds("event_time")
    # A file's rows collapse to one per window before anything is joined.
    windows = errors.groupBy("file_name", "file_mtime", window_end(second).alias("ends")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("weight").alias("requests"), F.max(second).alias("second"))
    files = windows.groupBy("file_name", F.unix_micros("file_mtime").alias("written")).agg(
        F.max("second").alias("second"))
    reached = newest_before(files, "written", "second", DAY_SECONDS * 1_000_000).select("file_name", "newest")
    late = F.col("ends") <= F.col("newest") - delay_seconds
    return windows.join(reached, "file_name").groupBy("file_name", "file_mtime").agg(
        F.sum("lines").cast("bigint").alias("error_lines"),
        F.sum(F.when(late, F.col("lines")).otherwise(0)).cast("bigint").alias("late_lines"),
        F.sum(F.when(late, F.col("requests")).otherwise(0)).cast("bigint").alias("late_requests"),
    )


def url_error_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs and hours with over five errors and over three times the usual hourly errors.

    Usual is the mean of the 24 hours before.  ``clients`` tells an outage, which hits many,
    from a single abuser.  Lines ingested twice count once.
    """
    errors = _errors(spark, tables_dir).where("event_time IS NOT NULL").select(
        *KEY, "url", "ip", "event_time", "weight").distinct()
    # Per client first: this makes the distinct count exact and a hot URL many small groups.
    hour = F.floor(F.unix_seconds("event_time") / 3600)
    hours = errors.groupBy("url", hour.alias("hour"), "ip").agg(F.sum("weight").alias("errors")) \
        .groupBy("url", "hour").agg(F.sum("errors").alias("error_count"), F.count("ip").alias("clients"))
    day_before = Window.partitionBy("url").orderBy("hour").rangeBetween(-24, -1)
    usual = hours.withColumn("before", F.coalesce(F.sum("error_count").over(day_before), F.lit(0)))
    return usual.where("error_count > 5 AND 8 * error_count > before").select(
        "url", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        F.col("error_count").cast("bigint").alias("error_count"), (F.col("before") / 24.0).cast("double").alias("usual_count"), "clients")


def client_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's visits over all servers, with their errors and whether they ended in one.

    A visit ends when over 30 minutes pass without a request.  Lines ingested twice count once.
    """
    timed = parse_requests(access_lines(spark, tables_dir), "value", keep=KEY,
                           where=lambda f: f["parsed"] & f["event_time"].isNotNull(),
                           fields=("ip", "event_time", "status"))
    return visits(timed.select(*KEY, "ip", "event_time", "status", "weight").distinct())


def parse_quality_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: lines, parsed, wrappers, parsed without a time, requests."""
    return parse_quality(_requests(spark, tables_dir))


def _timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_requests(access_lines(spark, tables_dir), "value", keep=KEY,
                          where=lambda f: f["parsed"] & f["event_time"].isNotNull())


def render_combined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed, timed requests written back as canonical combined-format lines in UTC."""
    r = _timed(spark, tables_dir)
    return r.select(*KEY, combined_line("ip", "event_time", "method", "url", "status", "size",
                                        "referer", "user_agent").alias("line"))


def render_short_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed, timed requests written as short lines: address, time, request, status."""
    r = _timed(spark, tables_dir)
    return r.select(*KEY, short_line("ip", "event_time", "method", "url", "status").alias("line"))


__all__ = [
    "client_visits",
    "error_alerts_readme_threshold",
    "error_bursts",
    "error_frequency_ip",
    "error_frequency_ip_url",
    "error_frequency_url",
    "error_requests",
    "error_rate_per_server_hour",
    "error_total",
    "expand_repeats",
    "expand_repeats_legacy",
    "file_error_alerts",
    "file_error_alerts_legacy",
    "get_status_lines",
    "ip_window_alerts",
    "late_lines_per_file",
    "normalize_repeat_lines",
    "parse_access_log",
    "parse_quality_per_file",
    "render_combined_lines",
    "render_short_lines",
    "request_triples",
    "unparsed_lines",
    "unwrap_repeats_body_only",
    "url_error_spikes",
    "weighted_error_total",
    "window_counts",
]
