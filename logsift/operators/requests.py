"""Line-level operators: repeat handling, request parsing and quarantine.

All of them are narrow transformations (no shuffle) built from native
expressions, and they work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import (
    EXACT,
    REQUEST_FIELDS,
    get_status,
    is_wrapper,
    packed_request,
    repeat_weight,
    request_columns,
    unwrap,
)

# Rows a single fan-out task emits for one line before the work is spread out.
FANOUT_CHUNK = 4096


def normalize_repeats(
    lines: DataFrame,
    value: str = "value",
    mode: str = EXACT,
    keep_prefix: bool = True,
    out: str = "line",
) -> DataFrame:
    """Add ``weight``, ``wrapper`` and the read line ``out`` for each row.

    The weight is read from the original text before unwrapping, so a wrapper
    behind a syslog tag still carries its count.
    """
    return lines.select(
        "*",
        repeat_weight(value, mode).alias("weight"),
        is_wrapper(value).alias("wrapper"),
        unwrap(value, keep_prefix).alias(out),
    )


def parse_requests(
    lines: DataFrame,
    value: str = "value",
    mode: str = EXACT,
    keep_prefix: bool = True,
    keep: Sequence[str] = (),
    where: Callable[[dict[str, Column]], Column] | None = None,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Parse access-log lines into request records.

    Output: the ``keep`` columns, then the request ``fields`` (all of ip,
    event_time, method, url, status, size, referer, user_agent and parsed by
    default), weight and wrapper.  Unparsed rows keep their weight and have
    NULL request fields.  A NULL line is an unparsed line.

    ``where`` selects rows by a condition on the fields (a function of the
    field columns).  It is applied inside a one-row generator rather than as a
    filter on top: Catalyst would push such a filter below the parsing
    projection and evaluate the regex once per predicate, whereas here the
    line is parsed once and only the requested ``fields`` of selected rows
    are built.
    """
    read = normalize_repeats(lines, value, mode, keep_prefix, out="_line")
    packed = read.select(*keep, "_line", "weight", "wrapper",
                         packed_request("_line").alias("_packed"))
    columns = request_columns("_line", "_packed")
    names = [n for n in REQUEST_FIELDS if fields is None or n in fields or n == "parsed"]
    if where is None:
        return packed.select(*keep, *[columns[n].alias(n) for n in names], "weight", "wrapper")
    row = F.struct(*[columns[n].alias(n) for n in names])
    selected = packed.select(*keep, "weight", "wrapper",
                             F.inline(F.when(where(columns), F.array(row))))
    return selected.select(*keep, *names, "weight", "wrapper")


def parse_errors(
    lines: DataFrame,
    value: str = "value",
    mode: str = EXACT,
    keep_prefix: bool = True,
    keep: Sequence[str] = (),
    min_status: int = 400,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Parsed requests whose status is ``min_status`` or above, parsed in one pass."""
    return parse_requests(lines, value, mode, keep_prefix, keep,
                          where=lambda f: f["parsed"] & (f["status"] >= min_status),
                          fields=fields)


def with_get_status(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``status`` as the simple analyzer reads it (GET over HTTP/1.1, else 0)."""
    return lines.withColumn("status", get_status(value))


def errors(requests: DataFrame, min_status: int = 400) -> DataFrame:
    """Parsed requests whose status is ``min_status`` or above (4xx and 5xx alike)."""
    return requests.where(F.col("parsed") & (F.col("status") >= min_status))


def unparsed(requests: DataFrame) -> DataFrame:
    """Rows whose read line is not a combined-format request."""
    return requests.where(~F.col("parsed"))


def request_triples(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """ip, url and status per row, with ("", "", 0) for rows that do not parse."""
    return requests.select(
        *keep,
        F.when(F.col("parsed"), F.col("ip")).otherwise(F.lit("")).alias("ip"),
        F.when(F.col("parsed"), F.col("url")).otherwise(F.lit("")).alias("url"),
        F.when(F.col("parsed"), F.col("status")).otherwise(F.lit(0)).alias("status"),
    )


def with_arrival_time(df: DataFrame, name: str = "arrival_time") -> DataFrame:
    """Stamp every row with the processing time (one value per query or micro-batch)."""
    return df.withColumn(name, F.current_timestamp())


def expand_repeats(weighted: DataFrame, weight: str = "weight",
                   chunk: int = FANOUT_CHUNK) -> DataFrame:
    """One row per request: each row repeated ``weight`` times, without a cap.

    Rows of weight up to ``chunk`` are fanned out where they are.  Heavier rows
    are first cut into chunks of ``chunk`` copies, the chunks are spread over
    all partitions, and each chunk is fanned out there, so a single line that
    claims two billion repeats neither builds a huge array nor lands in one task.
    """
    light = weighted.where(F.col(weight) <= chunk)
    light_rows = light.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(weight))))

    heavy = weighted.where(F.col(weight) > chunk)
    chunks = heavy.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(weight) - 1) / chunk).cast("int")))
    )
    spread = chunks.repartition("_chunk", *[c for c in weighted.columns])
    heavy_rows = spread.withColumn(
        "_copy",
        F.explode(F.sequence(
            F.lit(1), F.least(F.lit(chunk), F.col(weight) - F.col("_chunk") * chunk)
        )),
    ).drop("_chunk")
    return light_rows.unionByName(heavy_rows).drop("_copy")
