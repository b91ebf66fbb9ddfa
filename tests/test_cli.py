"""The command line runs a batch job by name."""

from __future__ import annotations

import inspect

import pytest

from compare import data_dir
from logsift.__main__ import FILE_JOBS, TOPIC_JOBS, _parser, main
from logsift.session import run_dir
from logsift.streaming import jobs


def test_batch_job_writes_a_new_folder(spark):
    out = f"{run_dir(spark, 'cli')}/totals"
    assert main(["batch", "weighted_error_total", "--tables", data_dir("sf0.001"), "--out", out]) == 0
    row = spark.read.parquet(out).first()
    assert row["errors"] >= row["error_lines"] > 0


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["batch", "no_such_job", "--tables", "."])


def test_file_alert_stream_from_the_command_line(spark, tmp_path):
    # Made-up log lines: three failed sign-ins from one client within a second.
    logs = tmp_path / "logs"
    logs.mkdir()
    line = '10.0.0.9 - - [02/Mar/2026:00:00:0{} +0000] "POST /signin HTTP/1.1" 401 5 "-" "ua"\n'
    (logs / "access.log").write_text("".join(line.format(s) for s in (1, 2, 3)))
    work = run_dir(spark, "cli_stream")
    args = ["file-alerts", "--logs", str(logs), "--out", f"{work}/out",
            "--checkpoint", f"{work}/ck", "--available-now"]
    assert main(args) == 0
    rows = spark.read.parquet(f"{work}/out/alerts").collect()
    assert [(r["url"], r["ip"], r["error_count"]) for r in rows] == [("/signin", "10.0.0.9", 3)]


def test_alerts_with_a_watermark_keep_what_they_leave_out(spark, tmp_path):
    """Made-up lines: two failed sign-ins, and one from a clock that runs years ahead."""
    (tmp_path / "access.log").write_text("".join(
        f'10.0.0.9 - - [02/Mar/{year}:00:00:01 +0000] "POST /signin HTTP/1.1" 401 5 "-" "ua"\n' for year in (2026, 2026, 2096)))
    work = run_dir(spark, "cli_watermark")
    assert main(["file-alerts", "--logs", str(tmp_path), "--out", f"{work}/out", "--checkpoint", f"{work}/ck",
                 "--watermark", "10 seconds", "--available-now"]) == 0
    assert [r["error_count"] for r in spark.read.parquet(f"{work}/out/alerts").collect()] == [2]
    assert [r["event_time"].year for r in spark.read.parquet(f"{work}/out/clock-skew").collect()] == [2096]


def test_other_file_streams_from_the_command_line(spark, tmp_path):
    (tmp_path / "access.log").write_text('10.0.0.9 - - [02/Mar/2026:00:00:01 +0000] "GET /a HTTP/1.1" 500 5 "-" "ua"\n')
    work = run_dir(spark, "cli_watch")
    for job in FILE_JOBS:
        assert main(["watch-files", job, "--logs", str(tmp_path), "--out", f"{work}/{job}", "--checkpoint", f"{work}/ck-{job}",
                     "--available-now"]) == 0
    assert spark.read.parquet(f"{work}/window-counts").first()["error_count"] == 1


def test_topic_streams_take_the_subscribed_topic(monkeypatch):
    """Every job is started with its folders and the profile's topic."""
    args = _parser().parse_args(["watch-topic", "frequency-ip", "--tables", "t", "--out", "o", "--checkpoint", "c"])
    for name, job in TOPIC_JOBS.items():
        target = job if not name.startswith("frequency") else jobs.start_record_frequency
        names = list(inspect.signature(target).parameters)
        assert names[0] == "records" and "topic" in names, name
    called = []
    monkeypatch.setattr(jobs, "start_record_frequency", lambda *a, **k: called.append((a, k)))
    TOPIC_JOBS[args.job]("records", args.out, args.checkpoint, topic="logs")
    assert called == [(("records", ("ip",), "o", "c"), {"topic": "logs"})]


def test_showing_connection_options_prints_no_secret(spark, capfd):
    tables = data_dir("sf0.001")
    assert main(["batch", "kafka_connection_options", "--tables", tables]) == 0
    shown = capfd.readouterr().out
    secrets = {
        value for row in spark.read.parquet(f"{tables}/broker_profiles.parquet").collect()
        for value in (row["password"], row["truststore_password"]) if len(value or "") > 1}
    assert "***" in shown and secrets and not any(secret in shown for secret in secrets)
