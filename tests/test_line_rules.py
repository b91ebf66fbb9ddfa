"""Line-level rules: status extraction, combined-format parsing, repeat weights and unwrapping.

All log lines below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logsift.functions import EXACT, LEGACY, get_status, is_wrapper, repeat_weight, unwrap
from logsift.operators import parse_requests, request_triples

T = "[16/Jun/2025:12:00:00 +0000]"
SENTINEL = ("", "", 0)

# (case, line, GET-over-HTTP/1.1 status, (ip, url, status) after parsing)
LINE_CASES = [
    ("combined", f'10.0.0.1 - - {T} "GET /a HTTP/1.1" 404 12 "-" "ua"', 404, ("10.0.0.1", "/a", 404)),
    ("short", f'10.0.0.1 - - {T} "GET /a HTTP/1.1" 404', 404, SENTINEL),
    ("post", f'10.0.0.1 - - {T} "POST /a HTTP/1.1" 500 12 "-" "ua"', 0, ("10.0.0.1", "/a", 500)),
    ("http10", f'10.0.0.1 - - {T} "GET /a HTTP/1.0" 404 12 "-" "ua"', 0, ("10.0.0.1", "/a", 404)),
    ("not an error", f'10.0.0.1 - - {T} "GET /a HTTP/1.1" 399 12 "-" "ua"', 399, ("10.0.0.1", "/a", 399)),
    ("no size", f'10.0.0.1 - - {T} "GET /a?q=1 HTTP/1.1" 400 - "" ""', 400, ("10.0.0.1", "/a?q=1", 400)),
    ("named user", f'10.0.0.1 - bob {T} "GET /a HTTP/1.1" 404 12 "-" "ua"', 404, SENTINEL),
    ("ipv6", f'::1 - - {T} "GET /a HTTP/1.1" 404 12 "-" "ua"', 404, SENTINEL),
    ("ip out of range", f'999.0.0.1 - - {T} "GET /a HTTP/1.1" 404 12 "-" "ua"', 404, ("999.0.0.1", "/a", 404)),
    ("leading text", f'x 10.0.0.1 - - {T} "GET /a HTTP/1.1" 404 12 "-" "ua"', 404, SENTINEL),
    ("trailing request",
     f'10.0.0.1 - - {T} "GET /a HTTP/1.1" 200 12 "-" "ua" "GET /b HTTP/1.1" 500', 500, ("10.0.0.1", "/a", 200)),
    ("four digits", f'10.0.0.1 - - {T} "GET /a HTTP/1.1" 4040 12 "-" "ua"', 404, SENTINEL),
    ("unescaped dot", f'10.0.0.1 - - {T} "GET /a HTTP/1x1" 404 12 "-" "ua"', 404, SENTINEL),
    ("space in url", f'10.0.0.1 - - {T} "GET /a b HTTP/1.1" 404 12 "-" "ua"', 404, SENTINEL),
    ("bad date", '10.0.0.1 - - [soon] "GET /a HTTP/1.1" 404 12 "-" "ua"', 404, ("10.0.0.1", "/a", 404)),
    ("junk", "garbage", 0, SENTINEL),
    ("empty", "", 0, SENTINEL),
    ("null", None, 0, SENTINEL),
    ("carriage return", f'10.0.0.1 - - {T} "GET /a HTTP/1.1" 503 12 "-" "u\ra"\r', 503, ("10.0.0.1", "/a", 503)),
    ("arabic digits", f'10.0.0.1 - - {T} "GET /a HTTP/1.1" ٤٠٤ 12 "-" "ua"', 0, SENTINEL),
]


@pytest.fixture(scope="module")
def line_table(spark):
    rows = [(i, line) for i, (_, line, _, _) in enumerate(LINE_CASES)]
    return spark.createDataFrame(rows, "id int, value string")


def test_get_status(line_table):
    got = dict(line_table.select("id", get_status("value").alias("s")).collect())
    for i, (case, _, status, _) in enumerate(LINE_CASES):
        assert got[i] == status, case


def test_request_triples(line_table):
    parsed = parse_requests(line_table, keep=("id",))
    got = {r["id"]: (r["ip"], r["url"], r["status"]) for r in request_triples(parsed, keep=("id",)).collect()}
    for i, (case, _, _, triple) in enumerate(LINE_CASES):
        assert got[i] == triple, case


def test_parsed_fields(spark):
    line = f'10.0.0.1 - - [16/Jun/2025:14:00:00 +0200] "GET /a%20b HTTP/2" 200 00042 "ref x" "agent (x; y)" rt=0.1'
    df = spark.createDataFrame([(line,)], "value string")
    r = parse_requests(df).first()
    assert r["parsed"] and r["weight"] == 1
    assert r["event_time"] == dt.datetime(2025, 6, 16, 12, 0, 0)  # session time zone is UTC
    assert (r["method"], r["url"], r["status"], r["size"]) == ("GET", "/a%20b", 200, 42)
    assert (r["referer"], r["user_agent"]) == ("ref x", "agent (x; y)")


@pytest.mark.parametrize("size_token,size", [("-", None), ("12", 12), ("+5", None),
                                            ("99999999999999999999", None), ("1e3", None)])
def test_size_token(spark, size_token, size):
    line = f'10.0.0.1 - - {T} "GET /a HTTP/1.1" 200 {size_token} "-" "ua"'
    r = parse_requests(spark.createDataFrame([(line,)], "value string")).first()
    assert r["parsed"] and r["size"] == size


@pytest.mark.parametrize("text,parses", [
    ("16/Jun/2025:12:00:00 +0000", True), ("16/jun/2025:12:00:00 -0530", True),
    ("16/Jun/2025:12:00:00", False), ("2025-06-16T12:00:00Z", False), ("31/Feb/2025:12:00:00 +0000", False),
    ("16/006/2025:12:00:00 +0000", False), ("1750075200", False),
])
def test_event_time(spark, text, parses):
    line = f'10.0.0.1 - - [{text}] "GET /a HTTP/1.1" 200 1 "-" "ua"'
    r = parse_requests(spark.createDataFrame([(line,)], "value string")).first()
    assert r["parsed"]
    assert (r["event_time"] is not None) == parses


B = f'- - {T} "GET /a HTTP/1.1" 404 12 "-" "ua"'
# (case, line, exact weight, legacy weight, parses after unwrapping with the prefix kept)
REPEAT_CASES = [
    ("ordinary", f"10.0.0.1 {B}", 1, 1, True),
    ("zero", f"10.0.0.1 message repeated 0 times: [ {B}]", 1, 1, True),
    ("two", f"10.0.0.1 message repeated 2 times: [ {B}]", 2, 1, True),
    ("five", f"10.0.0.1 message repeated 5 times: [ {B}]", 5, 4, True),
    ("leading zeros", f"10.0.0.1 message repeated 0005 times: [ {B}]", 5, 4, True),
    ("largest", f"10.0.0.1 message repeated 2147483647 times: [ {B}]", 2147483647, 2147483646, True),
    ("overflow", f"10.0.0.1 message repeated 99999999999 times: [ {B}]", 1, 1, True),
    ("beyond 64 bits", f"10.0.0.1 message repeated 123456789012345678901234 times: [ {B}]", 1, 1, True),
    ("syslog prefix", f"web1 httpd: message repeated 3 times: [ 10.0.0.1 {B}]", 3, 2, False),
    ("no prefix", f"message repeated 3 times: [ 10.0.0.1 {B}]", 1, 1, False),
    ("no space after bracket", f"10.0.0.1 message repeated 3 times: [{B}]", 1, 1, False),
    ("text after bracket", f"10.0.0.1 message repeated 3 times: [ {B}] rt=1 rid=ab", 3, 2, True),
    ("carriage return in body", f'10.0.0.1 message repeated 3 times: [ {B[:-1]}\r"]', 3, 2, True),
]


@pytest.fixture(scope="module")
def repeat_table(spark):
    return spark.createDataFrame([(i, c[1]) for i, c in enumerate(REPEAT_CASES)], "id int, value string")


def test_repeat_weights(repeat_table):
    rows = repeat_table.select(
        "id", repeat_weight("value", EXACT).alias("w"), repeat_weight("value", LEGACY).alias("lw")
    ).collect()
    got = {r["id"]: (r["w"], r["lw"]) for r in rows}
    for i, (case, _, w, lw, _) in enumerate(REPEAT_CASES):
        assert got[i] == (w, lw), case


def test_unwrapped_lines_parse(repeat_table):
    parsed = parse_requests(repeat_table, keep=("id",))
    got = dict(parsed.select("id", "parsed").collect())
    for i, (case, _, _, _, parses) in enumerate(REPEAT_CASES):
        assert got[i] == parses, case


def test_body_only_unwrap(spark):
    line = f"web1 httpd: message repeated 3 times: [ 10.0.0.1 {B}] tail"
    df = spark.createDataFrame([(line,)], "value string")
    r = df.select(unwrap("value", keep_prefix=False).alias("l"), is_wrapper("value").alias("w")).first()
    assert r["w"] and r["l"] == f"10.0.0.1 {B}"
    assert parse_requests(df, keep_prefix=False).first()["parsed"]


def test_unknown_mode_rejected():
    with pytest.raises(ValueError):
        repeat_weight(F.col("value"), "sometimes")
