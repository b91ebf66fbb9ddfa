"""Scripted micro-batches over log files: re-emission, watermarks, restart and retries.

All log lines below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from logsift.plans.pipelines import ALERT_SCHEMA, final_alerts, final_counts, line_alerts
from logsift.session import run_dir
from logsift.sinks import BatchLog, MergedTable, read_batches
from logsift.sources import read_log_files
from logsift.streaming import alert_table, start_alert_table, start_file_alerts

BASE = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)
MTIME = 1_773_000_000  # after the last line was logged


def _line(second, ip="10.0.0.7", url="/signin", status=401):
    t = (BASE + dt.timedelta(seconds=second)).strftime("%d/%b/%Y:%H:%M:%S +0000")
    return f'{ip} - - [{t}] "POST {url} HTTP/1.1" {status} 10 "-" "ua"'


def _write(folder, index, lines):
    path = os.path.join(folder, f"access-{index:04d}.log")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(path, (MTIME + 10 * index, MTIME + 10 * index))


SCRIPT = [[0], [1, 4], [2, 5], [40], [41], [3]]


def _emissions(spark, out):
    rows = read_batches(spark, f"{out}/alerts", ALERT_SCHEMA).orderBy("batch_id").collect()
    return [(int(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp() - BASE.timestamp()),
             r["error_count"]) for r in rows]


@pytest.mark.parametrize("watermark,mode,expected,state_rows", [
    (None, "update", [(0, 3), (0, 4), (40, 2), (0, 5)], 3),
    ("10 seconds", "update", [(0, 3), (0, 4), (40, 2)], 1),
    ("10 seconds", "append", [(0, 4)], 1),
])
def test_scripted_batches(spark, tmp_path, watermark, mode, expected, state_rows):
    logs = str(tmp_path / "logs")
    os.makedirs(logs)
    for i, seconds in enumerate(SCRIPT):
        _write(logs, i, [_line(s) for s in seconds])
    work = run_dir(spark, "script")
    q = start_file_alerts(spark, logs, f"{work}/out", f"{work}/ck", max_files=1,
                          watermark=watermark, output_mode=mode, available_now=True)
    q.awaitTermination()
    assert _emissions(spark, f"{work}/out") == expected
    state = q.lastProgress["stateOperators"][0]["numRowsTotal"]
    if watermark:
        assert state == state_rows  # windows behind the watermark were evicted
    else:
        assert state >= state_rows  # nothing is evicted without a watermark


def test_restart_counts_each_file_once(spark, tmp_path):
    logs = str(tmp_path / "logs")
    os.makedirs(logs)
    work = run_dir(spark, "restart")
    for i in (0, 1):
        _write(logs, i, [_line(s) for s in SCRIPT[i]])
    start_file_alerts(spark, logs, f"{work}/out", f"{work}/ck", max_files=1,
                      available_now=True).awaitTermination()
    assert _emissions(spark, f"{work}/out") == [(0, 3)]
    _write(logs, 2, [_line(s) for s in SCRIPT[2]])
    start_file_alerts(spark, logs, f"{work}/out", f"{work}/ck", max_files=1,
                      available_now=True).awaitTermination()
    assert _emissions(spark, f"{work}/out") == [(0, 3), (0, 4)]


def test_batch_log_replaces_a_retried_batch(spark):
    path = f"{run_dir(spark, 'retry')}/alerts"
    writer = BatchLog(path, text_path=f"{path}-lines")
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "error_count bigint, line string")
    writer(batch, 0)
    writer(batch, 0)
    writer(batch.limit(1), 1)
    assert read_batches(spark, path).count() == 3
    assert spark.read.text(f"{path}-lines").count() == 3
    writer(batch.limit(0), 2)
    assert read_batches(spark, path).where("batch_id = 2").count() == 0


@pytest.mark.parametrize("fold_every", [2, 100])
def test_merged_table_takes_retries_and_any_order(spark, fold_every):
    path = run_dir(spark, "merge")
    schema = "k string, n bigint"
    table = MergedTable(path, lambda rows: rows.groupBy("k").agg(F.max("n").alias("n")), fold_every)
    assert table.read(spark, schema).collect() == []
    batches = [[("a", 2), ("b", 3)], [("a", 5), ("c", 2), ("a", 4)], [("b", 2)], [], [("c", 7)]]
    best = {}
    for batch_id, rows in enumerate(batches):
        for _ in range(2):  # the second time as after a failure
            table(spark.createDataFrame(rows, schema), batch_id)
        for k, n in rows:
            best[k] = max(n, best.get(k, n))
        assert {r["k"]: r["n"] for r in table.read(spark, schema).collect()} == best
    # A batch writes its own rows only.
    assert read_batches(spark, f"{path}/batches").where("batch_id = 2").count() == 1


def _random_folder(folder, files=9, seed=3):
    rng = random.Random(seed)
    lines_all = []
    order = list(range(files))
    rng.shuffle(order)
    for i in range(files):
        lines = []
        for _ in range(60):
            sec = rng.randrange(0, 90)
            ip = rng.choice(["10.0.0.1", "10.0.0.2"])
            url = rng.choice(["/basket", "/signin"])
            status = rng.choice([200, 401, 500])
            line = _line(sec, ip, url, status)
            if rng.random() < 0.1:
                line = f"{ip} message repeated {rng.randrange(0, 9)} times: [ {line[len(ip) + 1:]}]"
            lines.append(line)
        if i == 4:
            lines += lines[:10]  # a stretch of the file ingested twice
        _write(folder, order[i], lines)
        lines_all += lines
    return lines_all


def test_stream_alerts_equal_batch_alerts(spark, tmp_path):
    logs = str(tmp_path / "logs")
    os.makedirs(logs)
    _random_folder(logs)
    batch = line_alerts(read_log_files(spark, logs))
    work = run_dir(spark, "stream_vs_batch")
    start_file_alerts(spark, logs, f"{work}/out", f"{work}/ck", max_files=2,
                      available_now=True).awaitTermination()
    final = final_alerts(read_batches(spark, f"{work}/out/alerts", ALERT_SCHEMA))
    assert sorted(map(tuple, final.collect())) == \
        sorted(map(tuple, batch.collect()))
    table = f"{work}/table"
    start_alert_table(spark, logs, table, f"{work}/ck2", max_files=3,
                      available_now=True).awaitTermination()
    merged = alert_table(table).read(spark, ALERT_SCHEMA)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, batch.collect()))


def test_log_files_keep_carriage_returns_and_blank_lines(spark, tmp_path):
    logs = str(tmp_path / "logs")
    os.makedirs(logs)
    lines = ["a\r", "", "  b  ", "ü\rx", "é" * 9000]
    _write(logs, 0, lines)
    got = [r["value"] for r in read_log_files(spark, logs).collect()]
    assert sorted(got) == sorted(lines)
    assert read_log_files(spark, logs).where(F.col("file_name").endswith("access-0000.log")).count() == 5


def test_error_count_survives_restart(spark, tmp_path):
    from logsift.sinks import latest_batch
    from logsift.streaming import start_file_error_count

    logs = str(tmp_path / "logs")
    os.makedirs(logs)
    work = run_dir(spark, "count_restart")
    get = '10.0.0.1 - - [02/Mar/2026:00:00:01 +0000] "GET /a HTTP/1.1" {} 5 "-" "ua"'
    _write(logs, 0, [get.format(500), get.format(200), get.format(404)])
    start_file_error_count(spark, logs, f"{work}/out", f"{work}/ck", max_files=1,
                           available_now=True, echo=0).awaitTermination()
    assert latest_batch(spark, f"{work}/out").first()["error_count"] == 2
    _write(logs, 1, [get.format(503), "junk"])
    start_file_error_count(spark, logs, f"{work}/out", f"{work}/ck", max_files=1,
                           available_now=True, echo=0).awaitTermination()
    assert latest_batch(spark, f"{work}/out").first()["error_count"] == 3
    for i in (2, 3, 4):
        _write(logs, i, [get.format(500)])
    start_file_error_count(spark, logs, f"{work}/out", f"{work}/ck", max_files=1,
                           available_now=True, echo=0).awaitTermination()
    kept = spark.read.parquet(f"{work}/out").select("error_count").collect()
    assert sorted(r["error_count"] for r in kept) == [5, 6]  # only the newest result and the one before it


def test_alert_table_survives_restart(spark, tmp_path):
    logs = str(tmp_path / "logs")
    os.makedirs(logs)
    work = run_dir(spark, "table_restart")
    for i in (0, 1):
        _write(logs, i, [_line(s) for s in SCRIPT[i]])
    start_alert_table(spark, logs, f"{work}/table", f"{work}/ck", max_files=1,
                      available_now=True).awaitTermination()
    for i in (2, 3, 4):
        _write(logs, i, [_line(s) for s in SCRIPT[i]])
    start_alert_table(spark, logs, f"{work}/table", f"{work}/ck", max_files=1,
                      available_now=True).awaitTermination()
    rows = alert_table(f"{work}/table").read(spark, ALERT_SCHEMA).collect()
    got = sorted((int(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp() - BASE.timestamp()),
                  r["error_count"]) for r in rows)
    assert got == [(0, 4), (40, 2)]


def test_failed_batch_is_replaced_when_replayed(spark, tmp_path):
    from pyspark.errors import StreamingQueryException

    from logsift.streaming import alert_log, start_batches

    logs = str(tmp_path / "logs")
    os.makedirs(logs)
    for i, seconds in enumerate(SCRIPT[:3]):
        _write(logs, i, [_line(s) for s in seconds])
    work = run_dir(spark, "replay")
    writer = alert_log(f"{work}/out")

    def crash_after_writing_batch_1(batch, batch_id):
        writer(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("executor lost after the alert log was written")

    alerts = line_alerts(read_log_files(spark, logs, streaming=True, max_files=1))
    with pytest.raises(StreamingQueryException):
        start_batches(alerts, crash_after_writing_batch_1, f"{work}/ck",
                      available_now=True).awaitTermination()
    assert _emissions(spark, f"{work}/out") == [(0, 3)]
    start_batches(alerts, writer, f"{work}/ck", available_now=True).awaitTermination()
    assert _emissions(spark, f"{work}/out") == [(0, 3), (0, 4)]
    assert spark.read.text(f"{work}/out/lines").count() == 2


def test_sliding_bursts_agree_with_batch_bursts(spark, tmp_path):
    from logsift.operators import error_bursts, parse_errors
    from logsift.streaming import start_file_bursts

    logs = str(tmp_path / "logs")
    os.makedirs(logs)
    rng = random.Random(5)
    for i in range(4):
        lines = [_line(rng.randrange(0, 30), rng.choice(["10.0.0.1", "10.0.0.2"]), "/signin", 401)
                 for _ in range(40)]
        _write(logs, i, lines)
    batch = error_bursts(parse_errors(read_log_files(spark, logs)))
    work = run_dir(spark, "bursts")
    start_file_bursts(spark, logs, f"{work}/out", f"{work}/ck", max_files=1,
                      available_now=True).awaitTermination()
    windows = final_counts(read_batches(spark, f"{work}/out"))
    sliding = {(r["url"], r["ip"], r["window_start"]): r["error_count"] for r in windows.collect()}
    expected = batch.collect()
    assert expected
    for r in expected:
        start = r["second"] - dt.timedelta(seconds=4)
        assert sliding[(r["url"], r["ip"], start)] == r["error_count"]


def test_archive_replay_reads_each_file_once_across_restarts(spark):
    from logsift.sinks import append_archive, replay_archive

    work = run_dir(spark, "archive")
    schema = "file_name string, value string"
    first = [("/logs/a.log", "x\r"), ("/logs/a.log", ""), ("/logs/b.log", "  y ")]
    second = [("/logs/c.log", "z"), ("/logs/a.log", "x\r")]

    def replay():
        (replay_archive(spark, f"{work}/archive", max_files=1).writeStream.format("parquet")
         .option("path", f"{work}/out").option("checkpointLocation", f"{work}/ck")
         .trigger(availableNow=True).start().awaitTermination())

    append_archive(spark.createDataFrame(first, schema), f"{work}/archive")
    replay()
    append_archive(spark.createDataFrame(second, schema), f"{work}/archive")
    replay()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").select("file_name", "value").collect())
    assert got == sorted(first + second)


def test_alert_log_echoes_a_bounded_number_of_lines(spark, capsys):
    path = f"{run_dir(spark, 'echo')}/alerts"
    writer = BatchLog(path, echo=2)
    lines = [(f"[2026-03-02 00:00:0{i}] ALERTE: 2 erreurs pour /a par 10.0.0.{i}",) for i in range(5)]
    writer(spark.createDataFrame(lines, "line string"), 0)
    printed = [x for x in capsys.readouterr().out.splitlines() if "ALERTE" in x]
    assert len(printed) == 2 and set(printed) <= {line for (line,) in lines}
    assert read_batches(spark, path).count() == 5


def test_log_files_by_glob_keep_their_paths(spark, tmp_path):
    for server in ("edge-01", "edge-02"):
        folder = tmp_path / "shop" / server
        folder.mkdir(parents=True)
        (folder / "access.log").write_text(f"{server} line\n", encoding="utf-8")
    rows = read_log_files(spark, str(tmp_path / "shop" / "*" / "*.log")).collect()
    got = sorted((r["file_name"].split("/")[-2], r["value"]) for r in rows)
    assert got == [("edge-01", "edge-01 line"), ("edge-02", "edge-02 line")]
