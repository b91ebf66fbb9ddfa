"""Column expressions that write requests and alerts back out as text.

Times are written in UTC.  Formatting goes through ``date_format``, which uses
the session time zone, so each expression first shifts the instant to its UTC
wall clock; with the session in UTC (what the jobs set) the shift is a no-op.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logsift.functions.patterns import ALERT_TEMPLATE, ALERT_TIME_FORMAT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_text(ts: Column | str, pattern: str) -> Column:
    """Format an instant as its UTC wall-clock time."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), pattern)


def log_time(ts: Column | str) -> Column:
    """Bracket time of an access log, e.g. 16/Jun/2025:12:00:00 +0000."""
    return F.concat(utc_text(ts, "dd/MMM/yyyy:HH:mm:ss"), F.lit(" +0000"))


def short_line(
    ip: Column | str, ts: Column | str, method: Column | str, url: Column | str,
    status: Column | str,
) -> Column:
    """IP - - [TIME] "METHOD URL HTTP/1.1" STATUS -- the simple feed's layout."""
    return F.format_string(
        '%s - - [%s] "%s %s HTTP/1.1" %03d',
        _col(ip), log_time(ts), _col(method), _col(url), _col(status),
    )


def combined_line(
    ip: Column | str, ts: Column | str, method: Column | str, url: Column | str,
    status: Column | str, size: Column | str, referer: Column | str,
    user_agent: Column | str,
) -> Column:
    """Canonical combined-format line; a NULL size is written as "-"."""
    return F.format_string(
        '%s - - [%s] "%s %s HTTP/1.1" %03d %s "%s" "%s"',
        _col(ip), log_time(ts), _col(method), _col(url), _col(status),
        F.coalesce(_col(size).cast("string"), F.lit("-")),
        _col(referer), _col(user_agent),
    )


def alert_line(
    window_start: Column | str, error_count: Column | str, url: Column | str,
    ip: Column | str, template: str = ALERT_TEMPLATE,
) -> Column:
    """Alert text, by default [START] ALERTE: COUNT erreurs pour URL par IP, START in UTC.

    ``template`` is a format string taking start, count, url and ip in that order.
    """
    return F.format_string(
        template,
        utc_text(window_start, ALERT_TIME_FORMAT), _col(error_count), _col(url), _col(ip),
    )
