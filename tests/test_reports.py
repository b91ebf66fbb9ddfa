"""Each report against a plain Python reading of the same lines."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from functools import cache
from statistics import median

import pytest
from pyspark.sql import functions as F

import logsift.plans.access_sql as sql
from compare import data_dir, duckdb_rows
from logsift.operators.clients import alike_sets
from logsift.operators.health import health_between, hourly_summaries
from logsift.operators.pages import page_patterns, steady_stretches
from logsift.plans import reports
from logsift.session import run_dir
from logsift.sinks.outputs import staged
from logsift.streaming.error_report import read_error_report, start_error_report

SCALES = ["odd", "sf0.01"]
HOUR = 3600


@cache
def requests(scale: str) -> list[dict]:
    """Parsed requests, with ``second`` for their time; lines ingested twice count once."""
    names, rows = duckdb_rows(sql.PARSE_ACCESS_LOG_SQL, data_dir(scale))
    found = [dict(zip(names, row)) for row in rows]
    for r in found:
        r["second"] = None if r["event_time"] is None else r["event_time"] // 1_000_000
        r["path"] = r["url"].split("?")[0] if r["parsed"] else None
    return [r for r in found if r["parsed"]]


def hour_start(hour: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(hours=hour)


def plain_patterns(paths, most=20):
    """Path to pattern, with all paths taken one part further at a time."""
    parts = {path: path.split("/") for path in paths}
    for k in range(2, max((len(p) for p in parts.values()), default=0)):
        following = defaultdict(set)
        for own in parts.values():
            if len(own) > k:
                following[tuple(own[:k])].add(own[k])
        crowded = {key for key, values in following.items() if len(values) > most}
        for own in parts.values():
            if len(own) > k and tuple(own[:k]) in crowded:
                own[k] = "*"
    return {path: "/".join(own) for path, own in parts.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_url_templates(spark, scale):
    rows = requests(scale)
    pattern, expected, urls = plain_patterns({r["path"] for r in rows}), defaultdict(lambda: [0, 0]), defaultdict(set)
    for r in rows:
        urls[pattern[r["path"]]].add(r["path"])
        expected[pattern[r["path"]]][0] += r["weight"]
        expected[pattern[r["path"]]][1] += r["weight"] * (r["status"] >= 400)
    got = {r[0]: tuple(r[1:]) for r in reports.url_templates(spark, data_dir(scale)).collect()}
    assert got == {p: (len(urls[p]), n, e, e / n) for p, (n, e) in expected.items()}


def test_patterns_of_deep_and_odd_paths(spark):
    """A branch that merges makes branches below it meet and merge too."""
    paths = {"", "/", "*", "//", "/item", "/item/", "/a b/*/x"}
    paths |= {f"/item/{k}" for k in range(21)} | {f"/few/{k}/x" for k in range(20)} | {f"/few/{k}/{j}" for k in range(2) for j in range(30)}
    paths |= {f"/item/{k}/part{k % 5}/{'é' * k}" for k in range(60)} | {"/deep" + "/d" * 2000}
    found = page_patterns(spark.createDataFrame([(p,) for p in paths], "path string"))
    assert {r["path"]: r["pattern"] for r in found.collect()} == plain_patterns(paths)


def visits_of(rows):
    """Requests of each visit in order."""
    by_client = defaultdict(list)
    for r in rows:
        if r["second"] is not None:
            by_client[r["ip"]].append(r)
    for own in by_client.values():
        own.sort(key=lambda r: (r["second"], r["file_name"].encode(), r["line_no"]))
        cuts = [k for k in range(1, len(own)) if own[k]["second"] - own[k - 1]["second"] > 1800]
        yield from (own[a:b] for a, b in zip([0, *cuts], [*cuts, len(own)]))


@pytest.mark.parametrize("scale", SCALES)
def test_error_paths(spark, scale):
    rows = requests(scale)
    pattern = plain_patterns({r["path"] for r in rows})
    took, leads, errors = Counter(), Counter(), 0
    for visit in visits_of(rows):
        end = next((k for k, r in enumerate(visit) if r["status"] >= 400), None)
        lead = [pattern[r["path"]] for r in visit[:end]]
        ways, states = {()}, {()}
        for page in lead:  # all ways of up to three pages that end here or earlier
            ways |= {(*way, page) for way in ways if len(way) < 3}
        leads.update(ways - states)
        if end is not None:
            errors += 1
            took.update((*way, pattern[visit[end]["path"]]) for way in ways - states)
    expected = {" > ".join(way): (n, leads[way[:-1]]) for way, n in took.items() if n >= 2 and 1000 * n >= errors}
    assert {r[0]: tuple(r[1:]) for r in reports.error_paths(spark, data_dir(scale)).collect()} == expected


@pytest.mark.parametrize("scale", SCALES)
def test_failing_networks(spark, scale):
    errors = Counter()
    for r in requests(scale):
        octets = tuple(map(int, r["ip"].split(".")))
        if r["status"] >= 400 and max(octets) <= 255:
            errors[octets] += r["weight"]
    total, unexplained, expected = sum(errors.values()), Counter(errors), set()
    for size in (4, 3, 2, 1):
        own = Counter()
        for octets, n in unexplained.items():
            own[octets[:size]] += n
        for network, n in own.items():
            if 100 * n >= total:
                inside = [a for a in errors if a[:size] == network]
                name = ".".join(map(str, (*network, 0, 0, 0)[:4])) + f"/{8 * size}"
                expected.add((name, sum(errors[a] for a in inside), n, len(inside)))
                unexplained.update({a: -unexplained[a] for a in inside})
    assert set(map(tuple, reports.failing_networks(spark, data_dir(scale)).collect())) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_timed_clients(spark, scale):
    seconds, expected = defaultdict(set), {}
    for r in requests(scale):
        if r["second"] is not None:
            seconds[r["ip"], r["url"]].add(r["second"])
    for key, own in seconds.items():
        gaps = [b - a for a, b in itertools.pairwise(sorted(own))]
        if len(gaps) >= 10:
            near = sum(abs(g - median(gaps)) * 10 <= median(gaps) for g in gaps)
            expected[key] = (len(gaps), median(gaps), near / len(gaps), median(gaps) >= 10 and near * 5 >= 4 * len(gaps))
    assert {(r[0], r[1]): tuple(r[2:]) for r in reports.timed_clients(spark, data_dir(scale)).collect()} == expected


def split_like_the_rule(n, e):
    """First and last place of each stretch, as the rule states it."""
    total, errors = sum(n), sum(e)
    strays = [abs(total * sum(e[:h + 1]) - errors * sum(n[:h + 1])) for h in range(len(n))]
    if max(strays) ** 2 <= 4 * total * errors * (total - errors):
        return [(0, len(n) - 1)]
    at = strays.index(max(strays)) + 1
    return split_like_the_rule(n[:at], e[:at]) + [(a + at, b + at) for a, b in split_like_the_rule(n[at:], e[at:])]


@pytest.mark.parametrize("scale", SCALES)
def test_page_error_levels(spark, scale):
    rows = requests(scale)
    pattern, hours, expected = plain_patterns({r["path"] for r in rows}), defaultdict(lambda: defaultdict(dict)), set()
    for r in rows:
        if r["second"] is not None:
            clients = hours[pattern[r["path"]]][r["second"] // HOUR]
            clients[r["ip"]] = clients.get(r["ip"], False) or r["status"] >= 400
    for page, own in hours.items():
        order = sorted(own)
        n, e = [len(own[h]) for h in order], [sum(own[h].values()) for h in order]
        for a, b in split_like_the_rule(n, e):
            total, errors = sum(n[a:b + 1]), sum(e[a:b + 1])
            expected.add((page, hour_start(order[a]), hour_start(order[b]), total, errors, errors / total))
    assert set(map(tuple, reports.page_error_levels(spark, data_dir(scale)).collect())) == expected


def test_stretches_of_large_pages():
    """Counts whose products don't fit 64 bits."""
    rng = random.Random(3)
    for size in (1, 10**6, 10**12):
        n = [rng.randint(1, 9) * size for _ in range(60)]
        e = [rng.choice([0, v // 3, v // 2]) if k < 30 else v // 5 for k, v in enumerate(n)]
        assert steady_stretches(n, e) == split_like_the_rule(n, e)


@pytest.mark.parametrize("scale", SCALES)
def test_trailing_day_health(spark, scale):
    rows = [r for r in requests(scale) if r["second"] is not None]
    hours = defaultdict(list)
    for r in rows:
        hours[r["second"] // HOUR].append(r)
    got = {r["hour_start"]: r for r in reports.trailing_day_health(spark, data_dir(scale)).collect()}
    assert set(got) == {hour_start(h) for h in hours}
    for hour in hours:
        day = [r for h in range(hour - 23, hour + 1) for r in hours.get(h, [])]
        check_health(got[hour_start(hour)], day)


def check_health(row, day):
    failing = len({r["ip"] for r in day if r["status"] >= 400})
    sizes = [r["size"] for r in day if r["size"] is not None]
    assert row["requests"] == sum(r["weight"] for r in day)
    assert abs(row["failing_clients"] - failing) <= 0.05 * failing
    for name, q in (("median_size", 0.5), ("p95_size", 0.95)):
        value = row[name]
        assert (value is None) == (not sizes)
        if sizes:
            assert sum(s <= value for s in sizes) >= (q - 0.02) * len(sizes)
            assert sum(s < value for s in sizes) <= (q + 0.02) * len(sizes)


def test_health_of_any_range(spark):
    """Many clients and sizes, asked for by range, with an hour without errors and sizes."""
    rng = random.Random(4)
    rows = [{"ip": f"10.0.{rng.randrange(250)}.{rng.randrange(250)}", "status": rng.choice([200, 404]), "weight": 2,
             "size": rng.randrange(10**6), "hour": k % 5} for k in range(60_000)]
    rows += [{"ip": "10.0.0.1", "status": 200, "weight": 1, "size": None, "hour": 6}]
    df = spark.createDataFrame([(r["ip"], r["status"], r["weight"], r["size"], r["hour"]) for r in rows],
                               "ip string, status int, weight int, size long, hour int")
    hours = hourly_summaries(df.withColumn("event_time", F.timestamp_seconds(F.col("hour") * HOUR))).cache()
    for first, last in ((0, 6), (1, 3), (6, 6)):
        row = health_between(hours, f"1970-01-01 0{first}:00:00", f"1970-01-01 0{last}:00:00").first()
        check_health(row, [r for r in rows if first <= r["hour"] <= last])


def groups(pairs) -> set[frozenset]:
    """Connected groups of a list of pairs."""
    group = {}
    for a, b in pairs:
        both = group.get(a, {a}) | group.get(b, {b})
        group.update({x: both for x in both})
    return {frozenset(g) for g in group.values()}


def plain_groups(sets: dict[str, set], least: int = 3) -> set[frozenset]:
    own = {k: v for k, v in sets.items() if len(v) >= least}
    return groups((a, b) for a, b in itertools.combinations(own, 2) if 5 * len(own[a] & own[b]) >= 4 * len(own[a] | own[b]))


@pytest.mark.parametrize("scale", SCALES)
def test_scan_groups(spark, scale):
    urls = defaultdict(set)
    for r in requests(scale):
        if r["status"] >= 400:
            urls[r["ip"]].add(r["url"])
    found, rows = defaultdict(set), reports.scan_groups(spark, data_dir(scale)).collect()
    for r in rows:
        found[r["group_id"]].add(r["ip"])
        assert r["urls"] == len(urls[r["ip"]])
    assert all(r["clients"] == len(found[r["group_id"]]) for r in rows)
    assert {frozenset(g) for g in found.values()} == plain_groups(urls)


def test_alike_sets_in_large_and_close_groups(spark):
    """Equal sets, sets that lack an item each, chains, and two scans that share much but not enough."""
    rng, sets = random.Random(5), {}
    for scan in range(6):
        items = {f"/{scan if k > 12 else 'both'}/{k}" for k in range(24)}
        for client in range(60):
            sets[f"{scan}-{client}"] = items - ({rng.choice(sorted(items))} if client % 2 else set())
    chain = [f"/c/{k}" for k in range(80)]
    sets |= {f"chain-{k}": set(chain[k:k + 40]) for k in range(0, 40, 4)} | {"small": {"/0/20", "/0/21"}, "alone": {"a", "b", "c"}}
    pairs = spark.createDataFrame([(k, item) for k, items in sets.items() for item in items], "owner string, item string")
    found = defaultdict(set)
    for r in alike_sets(pairs).collect():
        found[r["group_id"]].add(r["owner"])
    expected = plain_groups(sets)
    together = {pair for g in expected for pair in itertools.combinations(sorted(g), 2)}
    got = {pair for g in found.values() for pair in itertools.combinations(sorted(g), 2)}
    assert got <= together and len(got) >= 0.95 * len(together)


@pytest.mark.parametrize("scale", SCALES)
def test_undelivered_lines(spark, scale):
    _, lines = duckdb_rows("SELECT DISTINCT file_name, line_no, value FROM access_lines", data_dir(scale))
    _, records = duckdb_rows("SELECT value FROM kafka_records WHERE topic = 'logs' AND value IS NOT NULL", data_dir(scale))
    files = Counter(value.encode() for _, _, value in lines)
    sent = Counter({value: n for (value,), n in records.items()})
    got = {r["value"].encode(): tuple(r[1:]) for r in reports.undelivered_lines(spark, data_dir(scale)).collect()}
    assert got == {v: (n, sent[v], n - sent[v]) for v, n in files.items() if n > sent[v]}


def test_undelivered_lines_match_bytes(spark, tmp_path):
    """Made-up lines of which some were sent, some twice, and some with other bytes."""
    lines = [("f", k, v) for k, v in enumerate(["a", "a", "a", "b", "", "é", "c\r", "d"])] + [("f", 0, "a"), ("g", 0, "a")]
    spark.createDataFrame(lines, "file_name string, line_no long, value string").write.parquet(f"{tmp_path}/access_lines.parquet")
    sent = [(b"a", "logs"), (b"a", "other"), (b"b", "logs"), (b"b", "logs"), (b"", "logs"), ("é".encode("latin-1"), "logs"), (b"c", "logs"), (None, "logs"), (b"x", "logs")]
    spark.createDataFrame([(None, v, t, 0, k, None, 0) for k, (v, t) in enumerate(sent)],
                          "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int") \
        .write.parquet(f"{tmp_path}/kafka_records.parquet")
    got = set(map(tuple, reports.undelivered_lines(spark, str(tmp_path)).collect()))
    assert got == {("a", 4, 1, 3), ("é", 1, 0, 1), ("c\r", 1, 0, 1), ("d", 1, 0, 1)}


def plain_report(rows):
    counts, clients = Counter(), defaultdict(set)
    for r in rows:
        if r["second"] is None or r["status"] < 400:
            continue
        folders = r["file_name"].split("/")
        hour = hour_start(r["second"] // HOUR)
        values = (hour, folders[-2] if len(folders) > 1 else "", "/".join(r["path"].split("/")[:2]), f"{str(r['status'])[0]}xx")
        for shown in itertools.product((True, False), repeat=4):
            key = (hour.date(), *(v if s else None for v, s in zip(values, shown)))
            counts[key] += r["weight"]
            clients[key].add(r["ip"])
    return {(*key, n, len(clients[key])) for key, n in counts.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_daily_error_report(spark, scale):
    assert set(map(tuple, reports.daily_error_report(spark, data_dir(scale)).collect())) == plain_report(requests(scale))


def test_error_report_updates_changed_days_only(spark):
    """The lines of some days arrive first, then the others, then lines that were read before."""
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/access_lines.parquet")
    early = F.col("value").rlike("0[2-4]/Mar/2026")
    work, written = run_dir(spark, "report-updates"), []
    for rows in (lines.where(early), lines.where(~early), lines.where(~early).limit(500)):
        rows.coalesce(1).write.mode("append").parquet(f"{work}/lines")
        stream = spark.readStream.schema(lines.schema).parquet(f"{work}/lines")
        start_error_report(stream, f"{work}/report", f"{work}/checkpoint", available_now=True).awaitTermination()
        files = spark.read.parquet(f"{work}/report/report").select("log_date", F.input_file_name().alias("file")).distinct()
        written.append({tuple(r) for r in files.collect()})
    assert set(map(tuple, read_error_report(spark, f"{work}/report").collect())) == plain_report(requests("sf0.01"))
    assert written[0] & written[1] and written[1] - written[0]  # some days stayed, others were written


def test_error_paths_store_no_urls_with_the_dated_requests(spark, monkeypatch):
    stored = {}

    def noted(df, name):
        stored[name] = df.columns
        return staged(df, name)

    monkeypatch.setattr("logsift.operators.ways.staged", noted)
    assert reports.error_paths(spark, data_dir("sf0.001")).columns == ["path", "visits", "lead_visits"]
    assert set(stored["dated-requests"]) == {"file_name", "line_no", "ip", "event_time", "status", "weight", "page"}
