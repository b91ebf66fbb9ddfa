"""Column expressions for "message repeated N times" wrapper lines.

A wrapper stands for N identical requests.  The weight of a line is the number
of requests it stands for; the read line is what the parser sees.  Everything
here is a native expression, so it runs inside whole-stage code generation and
the regex only runs on lines that contain the literal marker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logsift.functions.patterns import MAX_REPEAT, REPEAT_MARKER, REPEAT_WRAPPER

EXACT = "exact"
LEGACY = "legacy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_wrapper(line: Column | str) -> Column:
    """True when the line is a repeat wrapper (non-empty prefix, "[ " and a body)."""
    line = _col(line)
    return F.coalesce(line.contains(REPEAT_MARKER) & line.rlike(REPEAT_WRAPPER), F.lit(False))


def repeat_count(line: Column | str) -> Column:
    """The N a wrapper claims, as an int; NULL for other lines or an N above 2^31 - 1."""
    line = _col(line)
    return F.when(
        line.contains(REPEAT_MARKER),
        F.regexp_extract(line, REPEAT_WRAPPER, 2).try_cast("int"),
    )


def repeat_weight(line: Column | str, mode: str = EXACT) -> Column:
    """Number of requests a line stands for.

    ``exact``: N for a wrapper with 1 <= N <= 2^31 - 1, else 1.
    ``legacy``: max(N - 1, 1) in that range, else 1 -- the one-short fan-out that
    older Spark versions produced from ``split(repeat('1', N - 1), '')``.
    """
    n = repeat_count(line)
    valid = n.between(1, MAX_REPEAT)
    if mode == EXACT:
        return F.when(valid, n).otherwise(F.lit(1))
    if mode == LEGACY:
        return F.when(valid, F.greatest(n - 1, F.lit(1))).otherwise(F.lit(1))
    raise ValueError(f"unknown repeat mode {mode!r}; use {EXACT!r} or {LEGACY!r}")


def unwrap(line: Column | str, keep_prefix: bool = True) -> Column:
    """The line a wrapper stands for; other lines pass unchanged.

    With ``keep_prefix`` the result is prefix, one space, body (so a wrapper whose
    prefix is the client address reads as an ordinary log line); without it the
    body alone, which also recovers wrappers behind a syslog tag.
    """
    line = _col(line)
    body = F.regexp_extract(line, REPEAT_WRAPPER, 3)
    rewritten = (
        F.concat(F.regexp_extract(line, REPEAT_WRAPPER, 1), F.lit(" "), body)
        if keep_prefix
        else body
    )
    return F.when(is_wrapper(line), rewritten).otherwise(line)
