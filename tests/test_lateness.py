"""Late and future-dated lines, ingestion that restarts, and totals of empty feeds.

All log lines below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import data_dir
from logsift.plans import access, kafka
from logsift.plans.pipelines import ALERT_SCHEMA
from logsift.session import run_dir, use_utc
from logsift.sinks import read_batches
from logsift.sources import read_table
from logsift.streaming import start_file_alerts, start_file_error_count
from logsift.streaming.jobs import start_clock_skew_log, start_record_ingest

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _line(second, ip="10.0.0.7", status=401):
    at = (BASE + dt.timedelta(seconds=second)).strftime("%d/%b/%Y:%H:%M:%S +0000")
    return f'{ip} - - [{at}] "POST /signin HTTP/1.1" {status} 10 "-" "ua"'


def _log(folder, index, lines):
    path = os.path.join(folder, f"{index:04d}.log")
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    written = BASE.timestamp() + 86_400 + index
    os.utime(path, (written, written))


def test_a_line_dated_a_year_ahead_costs_no_other_alert(spark, tmp_path):
    use_utc(spark)
    script = [[0, 1], [365 * 86_400], [6, 7], [12, 13]]
    for index, seconds in enumerate(script):
        _log(tmp_path, index, [_line(s) for s in seconds])
    work = run_dir(spark, "skew")
    start_file_alerts(spark, str(tmp_path), f"{work}/out", f"{work}/ck", max_files=1, watermark="10 seconds",
                      available_now=True).awaitTermination()
    assert read_batches(spark, f"{work}/out/alerts", ALERT_SCHEMA).count() == 3
    start_clock_skew_log(spark, str(tmp_path), f"{work}/skewed", f"{work}/ck2", available_now=True).awaitTermination()
    assert [r.event_time.year for r in read_batches(spark, f"{work}/skewed").collect()] == [2027]


def test_late_lines_equal_the_rows_a_stream_drops(spark, tmp_path):
    seconds = [0, 40, 20, 29, 30, 90, 79]
    logs = tmp_path / "logs"
    logs.mkdir()
    work, dropped = run_dir(spark, "lateness"), 0
    for index, second in enumerate(seconds):
        # Each file arrives after the one before it is done.
        _log(logs, index, [_line(second), _line(500, status=200)])
        query = start_file_alerts(spark, str(logs), f"{work}/out", f"{work}/ck", threshold=0, watermark="10 seconds",
                                  available_now=True)
        query.awaitTermination()
        dropped += sum(p["stateOperators"][0]["numRowsDroppedByWatermark"] for p in query.recentProgress if p["stateOperators"])
    rows = [(f"{index}", k, BASE + dt.timedelta(days=1, seconds=index), line)
            for index, second in enumerate(seconds) for k, line in enumerate([_line(second), _line(500, status=200)])]
    spark.createDataFrame(rows, "file_name string, line_no long, file_mtime timestamp, value string") \
        .write.parquet(f"{work}/access_lines.parquet")
    late = access.late_lines_per_file(spark, work).agg(F.sum("late_lines"), F.sum("error_lines")).first()
    assert dropped == 3 and tuple(late) == (3, len(seconds))


def test_late_records_equal_a_reading_in_offset_order(spark, monkeypatch):
    monkeypatch.setattr(kafka, "OFFSETS_TOGETHER", 50)
    for scale in ("sf0.001", "odd"):
        tables = data_dir(scale)
        errors = kafka.record_errors(kafka.records(spark, tables)).select(
            "partition", "offset", F.unix_seconds("event_time").alias("at"), "weight").where("at IS NOT NULL")
        expected = {r[0]: [0, 0, 0, 0] for r in kafka.log_lines(kafka.records(spark, tables)).select("partition").distinct().collect()}
        newest = {}
        for part, _, at, weight in sorted(map(tuple, errors.collect())):
            found, end = expected[part], at // 5 * 5 + 5
            found[0] += 1
            if part in newest:
                behind = newest[part] - end
                found[1] += behind >= 10
                found[2] += weight * (behind >= 10)
                found[3] = max(found[3], behind + 1)
            newest[part] = max(at, newest.get(part, at))
        got = {r[0]: list(r[1:]) for r in kafka.kafka_late_records(spark, tables).collect()}
        assert got == expected


def test_ingestion_files_every_record_once_across_restarts(spark):
    tables = data_dir("sf0.001")
    work = run_dir(spark, "ingest")
    records = read_table(spark, tables, "kafka_records")
    for part in range(2):
        records.where(F.col("offset") % 2 == part).write.mode("append").parquet(f"{work}/kafka_records.parquet")
        start_record_ingest(kafka.record_stream(spark, work), f"{work}/out", f"{work}/ck", available_now=True).awaitTermination()
    filed = sorted((r.partition, r.offset) for table in ("requests", "quarantine")
                   for r in read_batches(spark, f"{work}/out/{table}").collect())
    assert filed == sorted((r.partition, r.offset) for r in records.where("topic = 'logs'").collect())
    whole = kafka.stream_ingest_kafka_requests(spark, tables)
    columns = [c for c in whole.columns if c not in ("log_date", "line")]
    parsed = kafka.parse_kafka_requests(spark, tables).select(columns)
    assert whole.select(columns).exceptAll(parsed).isEmpty() and whole.count() == parsed.count() == len(filed)
    assert whole.where("log_date != to_date(record_time)").isEmpty()
