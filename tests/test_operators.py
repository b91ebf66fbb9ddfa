"""Operators on small tables built here, checked against brute-force Python.

All log lines below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from logsift.functions import combined_line, get_status, short_line
from logsift.operators import (
    error_bursts,
    error_frequency,
    errors,
    expand_repeats,
    normalize_repeats,
    parse_requests,
    window_counts,
)

BASE = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def _line(ip, second, method, url, status, size="12"):
    t = (BASE + dt.timedelta(seconds=second)).strftime("%d/%b/%Y:%H:%M:%S +0000")
    return f'{ip} - - [{t}] "{method} {url} HTTP/1.1" {status} {size} "-" "ua"'


def test_expand_repeats_spreads_heavy_lines(spark):
    rows = [("f", 1, 3, "a"), ("f", 2, 1, "b"), ("f", 3, 10_000, "c"), ("f", 4, 25, "d")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, weight int, line string")
    out = expand_repeats(df, chunk=7)
    got = Counter((r["line_no"], r["line"]) for r in out.collect())
    assert got == Counter({(1, "a"): 3, (2, "b"): 1, (3, "c"): 10_000, (4, "d"): 25})


def test_expand_count_equals_weight_sum(spark):
    lines = [f"10.0.0.{i % 3} message repeated {i} times: [ x]" if i % 2 else "plain" for i in range(40)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no int, value string")
    weighted = normalize_repeats(df)
    total = weighted.agg(F.sum("weight")).first()[0]
    assert expand_repeats(weighted.select("line_no", "weight", "line"), chunk=5).count() == total


def _random_errors(n=400, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        ip = rng.choice(["10.0.0.1", "10.0.0.2", "10.0.0.3"])
        url = rng.choice(["/a", "/b?q=1"])
        second = rng.randrange(0, 120)
        status = rng.choice([200, 404, 500, 503, 399])
        w = rng.choice([1, 1, 1, 2, 7])
        body = _line(ip, second, "GET", url, status)
        value = body if w == 1 else f"{ip} message repeated {w} times: [ {body[len(ip) + 1:]}]"
        rows.append((i, value, ip, url, second, status, w))
    return rows


def test_window_counts_and_bursts_brute_force(spark):
    rows = _random_errors()
    df = spark.createDataFrame([(r[0], r[1]) for r in rows], "line_no int, value string")
    errs = errors(parse_requests(df))
    per_window = defaultdict(int)
    per_second = defaultdict(int)
    for _, _, ip, url, sec, status, w in rows:
        if status >= 400:
            per_window[(sec // 5 * 5, url, ip)] += w
            per_second[(url, ip, sec)] += w
    got = {(int(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp() - BASE.timestamp()),
            r["url"], r["ip"]): r["error_count"] for r in window_counts(errs).collect()}
    assert got == dict(per_window)
    expected_bursts = {}
    for (url, ip, sec) in per_second:
        total = sum(per_second.get((url, ip, s), 0) for s in range(sec - 4, sec + 1))
        if total > 5:
            expected_bursts[(url, ip, sec)] = total
    got_bursts = {(r["url"], r["ip"],
                   int(r["second"].replace(tzinfo=dt.timezone.utc).timestamp() - BASE.timestamp())):
                  r["error_count"] for r in error_bursts(errs).collect()}
    assert got_bursts == expected_bursts


def test_error_frequency_brute_force(spark):
    rows = _random_errors(seed=11)
    df = spark.createDataFrame([(r[0], r[1]) for r in rows], "line_no int, value string")
    req = defaultdict(int)
    err = defaultdict(int)
    for _, _, ip, _, _, status, w in rows:
        req[ip] += w
        err[ip] += w if status >= 400 else 0
    got = {r["ip"]: (r["requests"], r["errors"], r["error_rate"])
           for r in error_frequency(parse_requests(df), ["ip"]).collect()}
    assert got == {ip: (req[ip], err[ip], err[ip] / req[ip]) for ip in req}


def test_rendered_lines_parse_back(spark):
    rows = [
        ("10.1.2.3", "[16/Jun/2025:14:00:00 +0200]", "GET", "/p/1?x=é", "007", "-", "", 'a "b'),
        ("10.1.2.4", "[01/Jan/2026:00:00:00 +0000]", "DELETE", "/x", "503", "123", "r", "ua"),
    ]
    lines = [f'{ip} - - {t} "{m} {u} HTTP/2" {s} {z} "{r}" "{a.replace(chr(34), "")}"'
             for ip, t, m, u, s, z, r, a in rows]
    df = parse_requests(spark.createDataFrame([(v,) for v in lines], "value string"))
    fields = ["ip", "event_time", "method", "url", "status", "size", "referer", "user_agent"]
    rendered = df.select(*fields, combined_line(*fields).alias("line"),
                         short_line("ip", "event_time", "method", "url", "status").alias("short"))
    again = parse_requests(rendered.withColumnRenamed("line", "value"), keep=("short",))
    a = sorted(tuple(r[f] for f in fields) for r in df.collect())
    b = sorted(tuple(r[f] for f in fields) for r in again.collect())
    assert a == b
    shorts = rendered.select("short", "status", "method").collect()
    short_df = spark.createDataFrame([(r["short"],) for r in shorts], "value string")
    assert parse_requests(short_df).where("parsed").count() == 0
    statuses = [r[0] for r in short_df.select(get_status("value")).collect()]
    assert statuses == [r["status"] if r["method"] == "GET" else 0 for r in shorts]
