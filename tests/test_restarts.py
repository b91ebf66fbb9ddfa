"""Every streaming job goes on after a restart as if it had never stopped.

Input arrives in three parts.  One run starts anew from its checkpoint after each part, the
other gets all parts at once, and both must end with the same result.
"""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from compare import data_dir, spark_rows
from logsift.plans.pipelines import final_counts
from logsift.session import run_dir
from logsift.sinks import latest_batch, read_batches
from logsift.sources import read_landed_records
from logsift.streaming import (
    start_file_bursts,
    start_file_window_counts,
    start_forward_to_kafka,
    start_record_archive,
    start_record_frequency,
)
from logsift.streaming.jobs import start_clock_skew_log, start_record_ingest

PARTS = 3


def _counts(spark, out):
    return final_counts(read_batches(spark, out))


def _ingested(spark, out):
    tables = [spark.read.parquet(f"{out}/{name}").drop("batch_id") for name in ("requests", "quarantine")]
    return tables[0].unionByName(tables[1])


FILE_JOBS = {
    "window counts": (lambda s, i, o, c: start_file_window_counts(s, i, o, c, available_now=True), _counts),
    "bursts": (lambda s, i, o, c: start_file_bursts(s, i, o, c, threshold=1, available_now=True), _counts),
    "clock skew": (lambda s, i, o, c: start_clock_skew_log(s, i, o, c, available_now=True),
                   lambda s, o: read_batches(s, o).drop("batch_id", "file_name", "file_mtime")),
    "forwarding": (lambda s, i, o, c: start_forward_to_kafka(s, i, "logs", c, outbox=o, available_now=True),
                   lambda s, o: s.read.parquet(o)),
}
TOPIC_JOBS = {
    "frequency": (lambda r, o, c: start_record_frequency(r, ("url",), o, c, available_now=True), latest_batch),
    "archive": (lambda r, o, c: start_record_archive(r, o, c, available_now=True),
                lambda s, o: s.read.option("lineSep", "\n").text(o)),
    "ingestion": (lambda r, o, c: start_record_ingest(r, o, c, available_now=True), _ingested),
}


def _same_after_restarts(spark, run, result, land):
    work = run_dir(spark, "restarts")
    for part in range(PARTS):
        land(f"{work}/in", part)
        run(f"{work}/in", f"{work}/stepwise", f"{work}/checkpoint-stepwise").awaitTermination()
    run(f"{work}/in", f"{work}/at-once", f"{work}/checkpoint-at-once").awaitTermination()
    rows = spark_rows(result(spark, f"{work}/stepwise"))
    assert rows and rows == spark_rows(result(spark, f"{work}/at-once"))


@pytest.mark.parametrize("name", sorted(FILE_JOBS))
def test_file_streams(spark, name):
    start, result = FILE_JOBS[name]
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/access_lines.parquet")
    part_of = F.pmod(F.xxhash64("value"), F.lit(PARTS))
    # One line from a clock that runs far ahead, made up for the test.
    ahead = spark.createDataFrame([('10.0.0.1 - - [02/Mar/2096:00:00:00 +0000] "GET /a HTTP/1.1" 500 1 "-" "-"',)], "value string")

    def land(folder, part):
        rows = lines.where(part_of == part).select("value").unionByName(ahead)
        rows.coalesce(1).write.option("lineSep", "\n").mode("append").text(folder)

    _same_after_restarts(spark, lambda i, o, c: start(spark, i, o, c), result, land)


@pytest.mark.parametrize("name", sorted(TOPIC_JOBS))
def test_topic_streams(spark, name):
    start, result = TOPIC_JOBS[name]
    records = spark.read.parquet(f"{data_dir('sf0.001')}/kafka_records.parquet")

    def land(folder, part):
        records.where(F.col("offset") % PARTS == part).coalesce(1).write.mode("append").parquet(folder)

    _same_after_restarts(spark, lambda i, o, c: start(read_landed_records(spark, i, streaming=True), o, c), result, land)


CONSOLE = """
import sys
from pyspark.sql import functions as F
from logsift.session import build_session
from logsift.sinks import start_console
from logsift.sources import read_log_files
spark = build_session(master="local[1]", shuffle_partitions=1)
lines = read_log_files(spark, sys.argv[1], streaming=True)
query = start_console(lines.groupBy().agg(F.count("*").alias("lines_so_far")))
query.processAllAvailable()
query.stop()
"""


def test_console_shows_the_whole_result(tmp_path):
    """Spark prints from a process of its own, so the job runs in one whose output can be read."""
    (tmp_path / "a.log").write_text("made-up line\nanother\n", encoding="utf-8")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", CONSOLE, str(tmp_path)], cwd=root, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "lines_so_far" in done.stdout and "|2 " in done.stdout
