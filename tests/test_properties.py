"""Property tests: Spark's parsing of random lines equals a brute-force Python reading.

Every line here is generated for the test.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logsift.functions import combined_line, get_status
from logsift.operators import parse_requests

WRAPPER = re.compile(r"^(.+) message repeated ([0-9]+) times: \[ (.+)\]", re.ASCII)
COMBINED = re.compile(
    r'^([0-9]+(?:\.[0-9]+){3}) - - \[([^\]]+)\] "(\w+) (\S+) HTTP/[0-9.]+" '
    r'([0-9]{3}) (\S+) "([^"]*)" "([^"]*)"', re.ASCII)
GET = re.compile(r'"GET .* HTTP/1.1" ([0-9]{3})', re.ASCII)

PIECES = st.sampled_from(list('ab/?=.-_ 0123456789"[]:\r\tüé') + ["%20", "GET", "HTTP/1.1"])
token = st.lists(PIECES, max_size=8).map("".join)
ip = st.one_of(st.from_regex(r"\A[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\Z"), token)
month = st.sampled_from(["Jan", "Feb", "Mar", "Jun", "Dec", "mar", "Foo"])
stamp = st.builds(
    lambda d, m, y, h, mi, s, z: f"{d:02d}/{m}/{y}:{h:02d}:{mi:02d}:{s:02d} {z}",
    st.integers(1, 31), month, st.integers(2020, 2030), st.integers(0, 24),
    st.integers(0, 59), st.integers(0, 60), st.sampled_from(["+0000", "-0500", "+0530", "Z", ""]))
method = st.sampled_from(["GET", "POST", "get", "PUT", "G-T"])
status = st.one_of(st.integers(0, 999).map(lambda s: f"{s:03d}"), st.sampled_from(["4040", "40", "abc"]))
line = st.builds(
    lambda i, t, m, u, p, s, z, r, a, tail: f'{i} - - [{t}] "{m} /{u} {p}" {s} {z} "{r}" "{a}"{tail}',
    ip, stamp, method, token, st.sampled_from(["HTTP/1.1", "HTTP/1.0", "HTTP/2", "HTTP/1x1"]), status,
    st.one_of(st.integers(0, 10**6).map(str), st.just("-"), token), token.map(lambda x: x.replace('"', "")),
    token.map(lambda x: x.replace('"', "")), st.sampled_from(["", " rt=1", '"x"', "\r"]))
wrapped = st.builds(lambda n, body: f"10.0.0.1 message repeated {n} times: [ {body[9:]}]",
                    st.sampled_from(["0", "1", "3", "0007", "2147483648"]), line)
lines = st.lists(st.one_of(line, line, wrapped, token), min_size=20, max_size=40)


def _python(value):
    weight = 1
    m = WRAPPER.match(value)
    if m:
        n = int(m.group(2))
        weight = n if 1 <= n <= 2147483647 else 1
        value = f"{m.group(1)} {m.group(3)}"
    p = COMBINED.match(value)
    if not p:
        return (None, None, None, None, False, weight)
    try:
        if not re.fullmatch(r".* [+-][0-9]{4}", p.group(2)):
            raise ValueError("the offset must be numeric, +HHMM or -HHMM")
        t = dt.datetime.strptime(p.group(2), "%d/%b/%Y:%H:%M:%S %z").astimezone(dt.timezone.utc)
        t = t.replace(tzinfo=None)
    except ValueError:
        t = None
    return (p.group(1), t, p.group(4), int(p.group(5)), True, weight)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines)
def test_parse_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    rows = parse_requests(df, keep=("i",)).collect()
    got = {r["i"]: (r["ip"], r["event_time"], r["url"], r["status"], r["parsed"], r["weight"]) for r in rows}
    for i, v in enumerate(values):
        assert got[i] == _python(v), v
    statuses = dict(df.select("i", get_status("value")).collect())
    for i, v in enumerate(values):
        m = GET.search(v)
        assert statuses[i] == (int(m.group(1)) if m else 0), v


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines)
def test_rendered_lines_parse_back(spark, values):
    df = parse_requests(spark.createDataFrame([(v,) for v in values], "value string"))
    fields = ["ip", "event_time", "method", "url", "status", "size", "referer", "user_agent"]
    timed = df.where("parsed AND event_time IS NOT NULL")
    rendered = timed.select(*fields, combined_line(*fields).alias("value"))
    again = parse_requests(rendered.select("value"))
    assert sorted(map(tuple, timed.select(*fields).collect())) == \
        sorted(map(tuple, again.where("parsed").select(*fields).collect()))
    assert again.where("NOT parsed").count() == 0
