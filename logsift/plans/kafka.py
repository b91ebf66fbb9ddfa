"""Jobs over the log topic, given a landed copy of it (``kafka_records``).

``kafka_records`` holds records in the Kafka source's own schema.  The batch
jobs read it as a table; the streaming jobs replay it as a stream, which is the
same plan they run against the brokers with ``read_kafka`` (see
``connect_options`` for the connection settings of a broker profile).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions import EXACT, LEGACY
from logsift.operators import over_threshold, parse_requests, window_counts, with_arrival_time
from logsift.operators.sequences import newest_before, window_end
from logsift.plans.pipelines import (
    ALERT_SCHEMA,
    final_alerts,
    frequency_columns,
    log_lines,
    record_alerts,
    record_errors,
    record_requests,
)
from logsift.session import run_dir, use_utc
from logsift.sinks import latest_batch, read_batches, write_table
from logsift.sources import (
    connection_options,
    profile_options,
    read_kafka,
    read_landed_records,
    read_table,
    spread,
)
from logsift.sources.files import LINE_SEP
from logsift.sources.kafka import redacted, topic_records
from logsift.streaming.jobs import (
    BREAK_INS,
    INCIDENT_PARTS,
    break_in_table,
    incident_table,
    start_record_alerts,
    start_record_archive,
    start_record_break_ins,
    start_record_frequency,
    start_record_incidents,
    start_record_ingest,
)

RECORD_KEY = ("partition", "offset", "record_time")
REQUEST_COLUMNS = ("ip", "event_time", "method", "url", "status", "size", "referer",
                   "user_agent", "parsed", "weight")
INGESTED = ("partition int, offset bigint, record_time timestamp, line string, ip string, event_time timestamp, "
            "method string, url string, status int, size bigint, referer string, user_agent string, "
            "parsed boolean, weight int, log_date date")
PROFILE = "prod"

#: Offsets of a partition that one task scans for earlier records.
OFFSETS_TOGETHER = 1 << 16


def _records_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/kafka_records.parquet"


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed topic as a table, with the session in UTC."""
    use_utc(spark)
    return spread(read_landed_records(spark, _records_path(tables_dir)))


def record_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed topic replayed as a stream, as the brokers would deliver it."""
    use_utc(spark)
    # A file stream reads folders or globs; this glob matches the table whether it is
    # one file or a folder of part files.
    return read_landed_records(spark, f"{tables_dir.rstrip('/')}/kafka_records.parque[t]", streaming=True)


def connect_options(spark: SparkSession, tables_dir: str, profile: str = PROFILE) -> dict[str, str]:
    """Kafka source options of one broker profile (log them only through ``redacted``)."""
    return profile_options(read_table(spark, tables_dir, "broker_profiles"), profile)


def topic_stream(spark: SparkSession, tables_dir: str, profile: str = PROFILE,
                 from_brokers: bool = False) -> DataFrame:
    """The log topic as a stream, subscribed with the profile's connection settings.

    ``from_brokers`` reads the brokers (latest offsets, lost offsets tolerated);
    otherwise the landed copy of the topic is replayed through the same plan.
    """
    options = connect_options(spark, tables_dir, profile)
    if from_brokers:
        use_utc(spark)
        return read_kafka(spark, options, min_partitions=spark.sparkContext.defaultParallelism)
    return record_stream(spark, tables_dir)


def kafka_connection_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker profile, the Kafka source options: servers, topic, TLS, SASL login."""
    return connection_options(read_table(spark, tables_dir, "broker_profiles"))


def land_kafka_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One decoded line per record of the log topic, written to a line table."""
    lines = log_lines(records(spark, tables_dir))
    return write_table(lines, f"{run_dir(spark, 'kafka_lines')}/lines")


def parse_kafka_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-topic records parsed into request records, written to a table."""
    parsed = record_requests(records(spark, tables_dir)).select(*RECORD_KEY, *REQUEST_COLUMNS)
    return write_table(parsed, f"{run_dir(spark, 'kafka_requests')}/requests")


def kafka_unparsed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the log topic that give no request, written to a quarantine table."""
    lines = log_lines(records(spark, tables_dir))
    rejected = parse_requests(lines, "line", keep=(*RECORD_KEY, "line"),
                              where=lambda f: ~f["parsed"], fields=())
    out = rejected.select(*RECORD_KEY, "line", F.col("line").isNull().alias("tombstone"))
    return write_table(out, f"{run_dir(spark, 'kafka_quarantine')}/records")


def kafka_event_time_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-topic alerts with windows on each request's logged time (replayable)."""
    return record_alerts(records(spark, tables_dir), time_col="event_time")


def arrival_time_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert rule on processing time, as one batch: one arrival window for all rows."""
    errs = with_arrival_time(record_errors(records(spark, tables_dir)))
    counts = window_counts(errs, time_col="arrival_time")
    return over_threshold(counts, 1).select("url", "ip", "error_count")


def _stream_alerts(spark: SparkSession, tables_dir: str, mode: str, job: str) -> DataFrame:
    folder = run_dir(spark, job)
    query = start_record_alerts(topic_stream(spark, tables_dir), f"{folder}/out",
                                f"{folder}/checkpoint", mode=mode, available_now=True)
    query.awaitTermination()
    emitted = read_batches(spark, f"{folder}/out/alerts", ALERT_SCHEMA)
    return final_alerts(emitted)


def kafka_error_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-topic alert job: arrival-time windows, update output, retry-safe alert log.

    Returns the final state of each alert (its largest emitted count).
    """
    return _stream_alerts(spark, tables_dir, EXACT, "kafka_alerts")


def kafka_error_alerts_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-topic alert job with the one-short repeat count."""
    return _stream_alerts(spark, tables_dir, LEGACY, "kafka_alerts_legacy")


def _stream_frequency(spark: SparkSession, tables_dir: str, keys: tuple[str, ...]) -> DataFrame:
    folder = run_dir(spark, "kafka_frequency")
    query = start_record_frequency(topic_stream(spark, tables_dir), keys, f"{folder}/out",
                                   f"{folder}/checkpoint", available_now=True)
    query.awaitTermination()
    schema = ", ".join(f"{k} string" for k in keys) + \
        ", requests bigint, errors bigint, error_rate double"
    return latest_batch(spark, f"{folder}/out", schema).select(*frequency_columns(keys))


def stream_error_frequency_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live requests, errors and error rate per client on the log topic (complete output)."""
    return _stream_frequency(spark, tables_dir, ("ip",))


def stream_error_frequency_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live requests, errors and error rate per URL on the log topic (complete output)."""
    return _stream_frequency(spark, tables_dir, ("url",))


def stream_ingest_kafka_requests(spark: SparkSession, tables_dir: str, from_brokers: bool = False) -> DataFrame:
    """Ingest the log topic into a request table and a quarantine by day; both, read back together.

    ``from_brokers`` ingests the live topic until stopped; otherwise its landed copy is worked off.
    """
    folder = run_dir(spark, "kafka_ingest")
    start_record_ingest(topic_stream(spark, tables_dir, from_brokers=from_brokers), f"{folder}/out",
                        f"{folder}/checkpoint", available_now=not from_brokers).awaitTermination()
    filed = [read_batches(spark, f"{folder}/out/{table}", INGESTED).withColumn("log_date", F.col("log_date").cast("date"))
             for table in ("requests", "quarantine")]
    return filed[0].unionByName(filed[1]).select(
        *RECORD_KEY, "log_date", "line", "parsed", *[c for c in REQUEST_COLUMNS if c != "parsed"])


def stream_error_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of failures of a client on a URL, at most 5 seconds apart, with over one error."""
    folder = run_dir(spark, "kafka_incidents")
    start_record_incidents(topic_stream(spark, tables_dir), f"{folder}/table", f"{folder}/checkpoint",
                           available_now=True).awaitTermination()
    return incident_table(f"{folder}/table").read(spark, INCIDENT_PARTS).where("error_count > 1").select(
        "url", "ip", F.timestamp_micros("start").alias("incident_start"), F.timestamp_micros("end").alias("incident_end"),
        "error_count")


def stream_break_ins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients whose sign-ins were refused more than five times before one succeeded."""
    folder = run_dir(spark, "kafka_break_ins")
    start_record_break_ins(topic_stream(spark, tables_dir), f"{folder}/table", f"{folder}/checkpoint",
                           available_now=True).awaitTermination()
    return break_in_table(f"{folder}/table").read(spark, BREAK_INS).select(
        "partition", "offset", "url", "ip", "first_refusal", F.col("record_time").alias("success_time"), "refusals")


def kafka_late_records(spark: SparkSession, tables_dir: str, delay_seconds: int = 10) -> DataFrame:
    """Per topic partition, the errors that a watermark on request time would drop.

    Records count one at a time in offset order.  ``needed_seconds`` is the smallest delay
    that would drop none.
    """
    topic = records(spark, tables_dir)
    second = F.unix_seconds("event_time")
    errors = record_errors(topic).where("event_time IS NOT NULL").select(
        "partition", "offset", "weight", second.alias("second"), window_end(second).alias("ends"))
    # How far the newest earlier error lies beyond the end of this one's window.
    behind = F.col("newest") - F.col("ends")
    late = F.coalesce(behind >= delay_seconds, F.lit(False))
    counted = newest_before(errors, "offset", "second", OFFSETS_TOGETHER, ("partition",)).groupBy("partition").agg(
        F.count(F.lit(1)).alias("error_records"), F.count_if(late).alias("late_records"),
        F.sum(F.when(late, F.col("weight")).otherwise(0)).alias("late_requests"),
        F.greatest(F.max(behind) + 1, F.lit(0)).alias("needed_seconds"))
    every = topic_records(topic).groupBy("partition").agg(F.count(F.lit(1)).alias("records"))
    counted = counted.withColumnRenamed("partition", "_partition")
    return every.join(counted, F.col("partition").eqNullSafe(F.col("_partition")), "left").select("partition", *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
        for c in ("error_records", "late_records", "late_requests", "needed_seconds")])


def stream_archive_kafka_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every line of the log topic as text, then read the archive back."""
    folder = run_dir(spark, "kafka_archive")
    query = start_record_archive(topic_stream(spark, tables_dir), f"{folder}/archive",
                                 f"{folder}/checkpoint", available_now=True)
    query.awaitTermination()
    return spark.read.option("lineSep", LINE_SEP).text(f"{folder}/archive")


__all__ = [
    "arrival_time_alerts",
    "connect_options",
    "kafka_connection_options",
    "kafka_error_alerts",
    "kafka_error_alerts_legacy",
    "kafka_event_time_alerts",
    "kafka_late_records",
    "kafka_unparsed_records",
    "land_kafka_lines",
    "parse_kafka_requests",
    "redacted",
    "stream_archive_kafka_lines",
    "stream_break_ins",
    "stream_error_frequency_ip",
    "stream_error_incidents",
    "stream_error_frequency_url",
    "stream_ingest_kafka_requests",
    "topic_stream",
]
