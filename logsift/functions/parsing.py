"""Native column expressions that turn log text into typed request fields.

The combined-format parser evaluates its regex once per line: a single
``regexp_replace`` rewrites the matched part of the line as
``ip method url status size time]referer"agent"`` and leaves any trailing text
after it.  The layout is unambiguous because of the groups' own character
classes (ip, method, url, status and size hold no space, the time holds no "]",
referer and agent hold no double quote), so three cheap ``split`` calls unpack
it.  A line that does not match comes back unchanged (a match never does: the
packed text differs from the line right after the ip), which is how ``parsed``
is told apart without a second regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logsift.functions.patterns import COMBINED, GET_STATUS, LOG_TIME_FORMAT

# Replacement that packs the groups as ip method url status size time]referer"agent".
_PACKED_LAYOUT = '$1 $3 $4 $5 $6 $2]$7"$8"'

REQUEST_FIELDS = (
    "ip",
    "event_time",
    "method",
    "url",
    "status",
    "size",
    "referer",
    "user_agent",
    "parsed",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(value: Column | str) -> Column:
    """Kafka payload bytes to text: UTF-8, each ill-formed sequence as U+FFFD.

    A leading byte-order mark is kept; a NULL payload (tombstone) stays NULL.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def get_status(line: Column | str) -> Column:
    """Status of a GET over HTTP/1.1 anywhere in the line, else 0 (never NULL).

    Lines without the literal ``"GET `` cannot match and skip the regex.
    """
    line = _col(line)
    status = F.regexp_extract(line, GET_STATUS, 1).try_cast("int")
    return F.coalesce(F.when(line.contains('"GET '), status), F.lit(0))


def packed_request(line: Column | str) -> Column:
    """One regex pass over the line; equals the line itself when it does not parse."""
    return F.regexp_replace(_col(line), COMBINED, _PACKED_LAYOUT)


def request_columns(line: Column | str, packed: Column | str) -> dict[str, Column]:
    """Typed request fields from a line and its ``packed_request``.

    Fields are NULL when the line does not parse; ``event_time`` is also NULL when
    the bracket text is not a valid time.  ``size`` is NULL unless the token is
    ASCII digits that fit a BIGINT.
    """
    line, packed = _col(line), _col(packed)
    parsed = F.coalesce(packed != line, F.lit(False))
    parts = F.split(packed, " ", 6)  # ip, method, url, status, size, rest
    time_rest = F.split(parts.getItem(5), "]", 2)  # time, referer"agent"trailing text
    quoted = F.split(time_rest.getItem(1), '"', 3)  # referer, agent, trailing text
    size_token = parts.getItem(4)

    def when_parsed(c: Column) -> Column:
        return F.when(parsed, c)

    return {
        "ip": when_parsed(parts.getItem(0)),
        "event_time": when_parsed(
            F.try_to_timestamp(time_rest.getItem(0), F.lit(LOG_TIME_FORMAT))
        ),
        "method": when_parsed(parts.getItem(1)),
        "url": when_parsed(parts.getItem(2)),
        "status": when_parsed(parts.getItem(3).try_cast("int")),
        "size": when_parsed(
            F.when(size_token.rlike("^[0-9]+$"), size_token.try_cast("bigint"))
        ),
        "referer": when_parsed(quoted.getItem(0)),
        "user_agent": when_parsed(quoted.getItem(1)),
        "parsed": parsed,
    }
