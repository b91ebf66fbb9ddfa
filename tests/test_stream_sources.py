"""Streams read every file they are given: folder tables, old files, other topics."""

from __future__ import annotations

import os

from compare import data_dir
from logsift.plans import kafka
from logsift.session import list_in_few_tasks, run_dir
from logsift.sinks import append_archive
from logsift.sources import read_table
from logsift.sources.files import files_per_trigger
from logsift.streaming import start_file_alerts, start_file_error_count, start_file_window_counts, start_record_alerts


def _alerts(spark, tables):
    return sorted(map(tuple, kafka.kafka_error_alerts(spark, tables).collect()))


def test_a_topic_stored_as_part_files_gives_the_same_alerts(spark):
    tables = data_dir("sf0.001")
    folder = run_dir(spark, "folder_tables")
    for name in ("kafka_records", "broker_profiles"):
        read_table(spark, tables, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    expected = _alerts(spark, tables)
    assert expected and _alerts(spark, folder) == expected


def test_a_file_older_than_a_week_is_read_after_a_restart(spark, tmp_path):
    # Made-up log lines.
    line = '10.0.0.9 - - [02/Mar/2026:00:00:01 +0000] "GET /x HTTP/1.1" 500 5 "-" "ua"\n'
    logs, work = tmp_path / "logs", run_dir(spark, "old_files")
    logs.mkdir()

    def add(name, lines, days_ago):
        (logs / name).write_text(line * lines)
        written = 1_800_000_000 - days_ago * 86_400
        os.utime(logs / name, (written, written))
        start_file_error_count(spark, str(logs), f"{work}/out", f"{work}/ck", available_now=True).awaitTermination()

    add("new.log", 3, 0)
    add("restored.log", 2, 8)
    batches = spark.read.parquet(f"{work}/out").orderBy("batch_id").collect()
    assert [row["error_count"] for row in batches] == [3, 5]


def test_alerts_come_from_the_subscribed_topic(spark):
    folder = run_dir(spark, "other_topic")
    records = read_table(spark, data_dir("sf0.001"), "kafka_records").filter("topic = 'logs'")
    records.selectExpr("key", "value", "'http-logs' topic", "partition", "offset", "timestamp", "timestampType") \
        .write.parquet(f"{folder}/kafka_records.parquet")
    for topic, found in (("http-logs", True), ("logs", False)):
        out = f"{folder}/{topic}"
        start_record_alerts(kafka.record_stream(spark, folder), out, f"{out}-ck", available_now=True,
                            topic=topic).awaitTermination()
        assert os.path.exists(f"{out.removeprefix('file:')}/alerts") == found


def test_a_large_backlog_takes_a_bounded_number_of_triggers():
    assert [files_per_trigger(files, 64) for files in (0, 10, 1024)] == [64, 64, 64]
    assert [-(-files // files_per_trigger(files, 64)) for files in (2_616, 26_160, 1_000_000)] == [16, 16, 16]


def test_an_archive_keeps_one_file_per_source_file(spark, tmp_path):
    # Made-up lines of two log files, read by several tasks.
    rows = [(f"/logs/{i % 2}.log", f"line {i}") for i in range(40)]
    append_archive(spark.createDataFrame(rows, "file_name string, value string").repartition(4), str(tmp_path / "archive"))
    assert len(list(tmp_path.glob("archive/file_name=*/*.txt"))) == 2
    assert sorted(map(tuple, spark.read.text(str(tmp_path / "archive")).select("file_name", "value").collect())) == sorted(rows)


def _with_many_partitions(spark, start, tmp_path, **options):
    """Run a stream over made-up failures in a session that shuffles into 40 partitions."""
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.log").write_text("".join(
        f'10.0.0.{i} - - [02/Mar/2026:00:00:01 +0000] "GET /x HTTP/1.1" 500 5 "-" "ua"\n' * 2 for i in range(60)))
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        start(spark, str(tmp_path / "logs"), str(tmp_path / "out"), str(tmp_path / "ck"), available_now=True,
              **options).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_state_has_no_more_partitions_than_cores_need(spark, tmp_path):
    _with_many_partitions(spark, start_file_alerts, tmp_path)
    assert len([p for p in (tmp_path / "ck/state/0").iterdir() if p.name.isdigit()]) == 8
    assert spark.read.parquet(str(tmp_path / "out/alerts")).count() == 60


def test_state_that_a_watermark_evicts_has_fewer_partitions(spark, tmp_path):
    _with_many_partitions(spark, start_file_alerts, tmp_path, watermark="10 seconds")
    assert len([p for p in (tmp_path / "ck/state/0").iterdir() if p.name.isdigit()]) == 2
    assert spark.read.parquet(str(tmp_path / "out/alerts")).count() == 60


def test_a_trigger_of_some_files_lists_them_without_a_job(spark, tmp_path):
    for i in range(40):
        (tmp_path / f"{i}.log").write_text(f"line {i}\n")
    session, group = spark.newSession(), f"listing {tmp_path}"
    list_in_few_tasks(session)
    session.sparkContext.setJobGroup(group, "list log files")
    try:
        lines = session.read.text([str(path) for path in tmp_path.iterdir()])
        assert not session.sparkContext.statusTracker().getJobIdsForGroup(group)
        assert lines.count() == 40
    finally:
        session.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_a_small_batch_is_one_file(spark, tmp_path):
    _with_many_partitions(spark, start_file_window_counts, tmp_path)
    assert len(list(tmp_path.glob("out/batch_id=0/*.parquet"))) == 1
    assert spark.read.parquet(str(tmp_path / "out")).count() == 60
