"""Incidents and break-ins on the log topic, in small batches of any order, with restarts.

All log lines below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from logsift.plans import kafka
from logsift.session import run_dir
from logsift.sources import read_landed_records
from logsift.streaming.jobs import (
    BREAK_INS,
    INCIDENT_PARTS,
    break_in_table,
    incident_table,
    start_record_break_ins,
    start_record_incidents,
)

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
RECORD = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def made_up_records(seed: int, n: int = 240) -> list[tuple]:
    """(value, topic, partition, offset, microseconds after START, ip, url, method, status, weight)."""
    rng, rows = random.Random(seed), []
    for offset in range(n):
        at = rng.choice([rng.randrange(60) * 1_000_000, rng.randrange(7_300_000_000), 5_000_001 * rng.randrange(8)])
        ip, url = rng.choice(["10.0.0.1", "10.0.0.2"]), rng.choice(["/signin", "/é?x"])
        method, status = rng.choice(["POST"] * 4 + ["GET"]), rng.choice([401, 401, 401, 500, 404, 200, 302] if offset % 7 == 0 else [401, 401, 503])
        weight = rng.choice([1, 1, 1, 3])
        line = f'- - [02/Mar/2026:00:00:00 +0000] "{method} {url} HTTP/1.1" {status} 10 "-" "ua"'
        line = f"{ip} {line}" if weight == 1 else f"{ip} message repeated {weight} times: [ {line}]"
        rows.append((line.encode(), "logs" if offset % 40 else "logs-retry", offset % 3, offset, at, ip, url, method, status, weight))
    return rows


def plain_incidents(rows: list[tuple]) -> set[tuple]:
    runs = {}
    for _, topic, _, _, at, ip, url, _, status, weight in sorted(rows, key=lambda r: r[4]):
        if topic == "logs" and status >= 400:
            own = runs.setdefault((url, ip), [])
            if own and at - own[-1][1] <= 5_000_000:
                own[-1][1:] = at, own[-1][2] + weight
            else:
                own.append([at, at, weight])
    return {(*key, *run) for key, own in runs.items() for run in own if run[2] > 1}


def plain_break_ins(rows: list[tuple]) -> set[tuple]:
    tries, found = {}, set()
    for _, topic, partition, offset, at, ip, url, method, status, weight in sorted(rows, key=lambda r: (r[4], r[2], r[3])):
        if topic != "logs" or method != "POST":
            continue
        refusals = tries.setdefault((url, ip), [])
        if status == 401:
            refusals.append((at, weight))
        elif status < 400:
            if sum(w for _, w in refusals) > 5:
                found.add((partition, offset, url, ip, refusals[0][0], at, sum(w for _, w in refusals)))
            refusals.clear()
    return found


def micros(time: dt.datetime) -> int:
    return (time.replace(tzinfo=dt.timezone.utc) - START) // dt.timedelta(microseconds=1)


@pytest.mark.parametrize("seed", [1, 2])
def test_results_after_every_batch_and_restart(spark, seed):
    rows = made_up_records(seed)
    random.Random(seed).shuffle(rows)
    work, seen = run_dir(spark, "live-topic"), []
    for batch in (rows[:5], rows[5:100], rows[100:170], rows[170:]):
        records = [(None, v, t, p, o, START + dt.timedelta(microseconds=at), 0) for v, t, p, o, at, *_ in batch]
        spark.createDataFrame(records, RECORD).coalesce(1).write.mode("append").parquet(f"{work}/topic")
        seen += batch
        # Started anew for every batch, from its checkpoint.
        for start, name in ((start_record_incidents, "incidents"), (start_record_break_ins, "break-ins")):
            topic = read_landed_records(spark, f"{work}/topic", streaming=True)
            start(topic, f"{work}/{name}", f"{work}/checkpoint-{name}", available_now=True).awaitTermination()
        runs = incident_table(f"{work}/incidents").read(spark, INCIDENT_PARTS).where("error_count > 1").collect()
        zero = int(START.timestamp()) * 1_000_000
        assert {(r["url"], r["ip"], r["start"] - zero, r["end"] - zero, r["error_count"]) for r in runs} == plain_incidents(seen)
        alerts = break_in_table(f"{work}/break-ins").read(spark, BREAK_INS).collect()
        assert {(r["partition"], r["offset"], r["url"], r["ip"], micros(r["first_refusal"]), micros(r["record_time"]), r["refusals"])
                for r in alerts} == plain_break_ins(seen)
    assert plain_break_ins(rows) and plain_incidents(rows)


def test_jobs_return_their_columns(spark, tmp_path):
    rows = [(None, v, t, p, o, START + dt.timedelta(microseconds=at), 0) for v, t, p, o, at, *_ in made_up_records(3)]
    spark.createDataFrame(rows, RECORD).write.parquet(f"{tmp_path}/kafka_records.parquet")
    spark.createDataFrame([("prod", "host:9092", "logs", None, None, "PLAINTEXT", None, None, None, None, None)],
                          "profile string, bootstrap_servers string, log_topic string, truststore_location string, ssl_cafile string, "
                          "security_protocol string, sasl_mechanism string, username string, password string, truststore_password string, "
                          "endpoint_check boolean").write.parquet(f"{tmp_path}/broker_profiles.parquet")
    incidents = kafka.stream_error_incidents(spark, str(tmp_path))
    assert incidents.columns == ["url", "ip", "incident_start", "incident_end", "error_count"]
    assert {(r[0], r[1], micros(r[2]), micros(r[3]), r[4]) for r in incidents.collect()} == plain_incidents(made_up_records(3))
    alerts = kafka.stream_break_ins(spark, str(tmp_path))
    assert {(*r[:4], micros(r[4]), micros(r[5]), r[6]) for r in alerts.collect()} == plain_break_ins(made_up_records(3))
