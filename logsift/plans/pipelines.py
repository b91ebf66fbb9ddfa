"""The analyses as plain DataFrame transformations, shared by batch and streaming jobs.

Each function takes lines or records (batch or streaming) and returns the
logical plan; sources and sinks stay at the edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import EXACT
from logsift.operators import (
    DEFAULT_KEYS,
    error_total,
    over_threshold,
    parse_errors,
    parse_requests,
    window_counts,
    with_alert_line,
    with_get_status,
)
from logsift.sources.kafka import LOG_TOPIC, decode_records, topic_records

ALERT_COLUMNS = ("window_start", "window_end", "url", "ip", "error_count", "line")
ALERT_SCHEMA = ("window_start timestamp, window_end timestamp, url string, ip string, "
                "error_count bigint, line string")
WINDOW_COUNT_COLUMNS = ("window_start", "window_end", "url", "ip", "error_count")


def error_requests(
    lines: DataFrame, value: str = "value", mode: str = EXACT, keep: Sequence[str] = (),
    keep_prefix: bool = True,
) -> DataFrame:
    """Parsed requests with status >= 400 and their weights."""
    return parse_errors(lines, value, mode, keep_prefix, keep)


def error_windows(
    errs: DataFrame,
    time_col: str = "event_time",
    duration: str = "5 seconds",
    slide: str | None = None,
    keys: Sequence[str] = DEFAULT_KEYS,
    watermark: str | None = None,
) -> DataFrame:
    """Summed error weight per window and key, optionally with a watermark on ``time_col``."""
    if watermark:
        errs = errs.withWatermark(time_col, watermark)
    return window_counts(errs, time_col, duration, slide, keys)


def alerts(
    errs: DataFrame,
    threshold: int = 1,
    time_col: str = "event_time",
    duration: str = "5 seconds",
    watermark: str | None = None,
) -> DataFrame:
    """Alert rows: windows whose error weight for one (url, ip) exceeds ``threshold``."""
    counts = error_windows(errs, time_col, duration, watermark=watermark)
    return with_alert_line(over_threshold(counts, threshold)).select(*ALERT_COLUMNS)


def final_counts(emitted: DataFrame) -> DataFrame:
    """The last state of re-emitted window counts, which only grow."""
    return emitted.groupBy("window_start", "window_end", "url", "ip").agg(F.max("error_count").alias("error_count"))


def final_alerts(emitted: DataFrame) -> DataFrame:
    """The last state of re-emitted alerts."""
    return with_alert_line(final_counts(emitted)).select(*ALERT_COLUMNS)


def line_alerts(lines: DataFrame, threshold: int = 1, mode: str = EXACT,
                watermark: str | None = None) -> DataFrame:
    """Log lines (``value``) to alerts on each request's own time."""
    return alerts(error_requests(lines, "value", mode), threshold, watermark=watermark)


def dated_ahead(time_col: str = "event_time", written: str = "file_mtime") -> Column:
    """Whether a request claims a time after its line was written."""
    return F.coalesce(F.col(time_col) > F.col(written), F.lit(False))


def punctual_alerts(lines: DataFrame, watermark: str, threshold: int = 1, mode: str = EXACT) -> DataFrame:
    """``line_alerts`` with a watermark that no request dated ahead of its file can move."""
    errs = error_requests(lines, "value", mode, keep=("file_mtime",))
    errs = errs.observe("clock_skew", F.count_if(dated_ahead()).alias("ahead")).where(~dated_ahead())
    return alerts(errs, threshold, watermark=watermark)


def log_lines(records: DataFrame, topic: str = LOG_TOPIC) -> DataFrame:
    """Records of the log topic as (partition, offset, record_time, line)."""
    return decode_records(topic_records(records, topic))


def record_requests(records: DataFrame, mode: str = EXACT, topic: str = LOG_TOPIC) -> DataFrame:
    """Parsed requests from the log topic, keyed by partition and offset."""
    return parse_requests(log_lines(records, topic), "line", mode,
                          keep=("partition", "offset", "record_time"))


def record_errors(records: DataFrame, mode: str = EXACT, topic: str = LOG_TOPIC) -> DataFrame:
    """Parsed requests with status >= 400 from the log topic, with their record time."""
    return parse_errors(log_lines(records, topic), "line", mode,
                        keep=("partition", "offset", "record_time"))


def record_alerts(records: DataFrame, threshold: int = 1, mode: str = EXACT,
                  time_col: str = "record_time", topic: str = LOG_TOPIC,
                  watermark: str | None = None) -> DataFrame:
    """Alerts on the log topic; windows on arrival (record) time by default."""
    return alerts(record_errors(records, mode, topic), threshold, time_col, watermark=watermark)


def get_error_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row, error_count: lines whose GET-over-HTTP/1.1 status is 400 or more."""
    return error_total(with_get_status(lines.select(value), value))


def frequency_columns(keys: Sequence[str]) -> list[str]:
    """Output columns of an error-frequency table keyed by ``keys``."""
    return [*keys, "requests", "errors", "error_rate"]
