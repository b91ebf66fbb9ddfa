"""Structured Streaming jobs: the same plans as the batch jobs, kept up to date.

Every job is started with a checkpoint folder, so offsets (or the files already
read) and aggregation state survive a restart.  Results leave through
``foreachBatch`` writers that replace a replayed batch's output
(``BatchLog``, ``MergedTable``), or through
Spark's exactly-once file sink.  By default a job runs on the micro-batch
trigger until stopped; ``available_now`` processes what is there and stops,
which is how backlogs are replayed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsift.functions import EXACT
from logsift.operators import error_frequency, parse_requests
from logsift.operators.sequences import break_ins, error_runs
from logsift.plans.pipelines import (
    ALERT_COLUMNS,
    WINDOW_COUNT_COLUMNS,
    dated_ahead,
    error_requests,
    error_windows,
    final_alerts,
    frequency_columns,
    get_error_count,
    line_alerts,
    log_lines,
    punctual_alerts,
    record_alerts,
    record_errors,
)
from logsift.session import few_state_partitions
from logsift.sinks import BatchLog, DerivedTable, MergedTable, start_console, start_publish, to_kafka_records
from logsift.sinks.batch_log import write_batch
from logsift.sinks.outputs import start_text_archive
from logsift.sources import LOG_TOPIC, read_log_files, read_socket_lines

BatchWriter = Callable[[DataFrame, int], None]


def start_batches(
    df: DataFrame,
    writer: BatchWriter,
    checkpoint: str,
    output_mode: str = "update",
    available_now: bool = False,
    name: str | None = None,
    evicted: bool = False,
) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` writer and a checkpoint.

    ``evicted`` says that a watermark keeps the state small.
    """
    stream = (df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(writer))
    if name:
        stream = stream.queryName(name)
    if available_now:
        stream = stream.trigger(availableNow=True)
    with few_state_partitions(df.sparkSession, evicted):
        return stream.start()


def alert_log(out_dir: str, echo: int = 0) -> BatchLog:
    """Alert rows under ``out_dir/alerts`` and alert text under ``out_dir/lines``."""
    return BatchLog(f"{out_dir}/alerts", text_path=f"{out_dir}/lines", echo=echo,
                    gather=True)


def alert_table(table_dir: str) -> MergedTable:
    """The current state of every alert; ``read`` gives it after any batch."""
    return MergedTable(table_dir, final_alerts)


def _log_lines(spark: SparkSession, log_dir: str, max_files: int | None) -> DataFrame:
    return read_log_files(spark, log_dir, streaming=True, max_files=max_files)


def start_file_alerts(
    spark: SparkSession,
    log_dir: str,
    out_dir: str,
    checkpoint: str,
    max_files: int | None = 16,
    threshold: int = 1,
    mode: str = EXACT,
    watermark: str | None = None,
    output_mode: str = "update",
    available_now: bool = False,
    echo: int = 0,
) -> StreamingQuery:
    """Alerts over a folder of log files, windows on each request's own time.

    Without a watermark, late lines still update their window (state is never
    evicted); with one, windows older than the watermark are dropped, and
    ``output_mode="append"`` emits each alert once, when its window closes.  With a
    watermark, errors dated ahead of their file's modification time are left out: one
    wrong clock would close the windows of every other server.  They are counted as
    ``ahead`` in the query's progress; start ``start_clock_skew_log`` beside it to keep them.
    """
    lines = _log_lines(spark, log_dir, max_files)
    alerts = punctual_alerts(lines, watermark, threshold, mode) if watermark else line_alerts(lines, threshold, mode)
    return start_batches(alerts, alert_log(out_dir, echo), checkpoint, output_mode, available_now,
                         evicted=watermark is not None)


def start_clock_skew_log(
    spark: SparkSession, log_dir: str, out_dir: str, checkpoint: str,
    max_files: int | None = 16, available_now: bool = False,
) -> StreamingQuery:
    """The errors dated ahead of their file, which alert streams with a watermark leave out."""
    errs = error_requests(_log_lines(spark, log_dir, max_files), keep=("file_name", "file_mtime"))
    return start_batches(errs.where(dated_ahead()), BatchLog(out_dir, gather=True), checkpoint, "append", available_now)


def start_file_window_counts(
    spark: SparkSession, log_dir: str, out_dir: str, checkpoint: str,
    max_files: int | None = 16, available_now: bool = False,
) -> StreamingQuery:
    """Error weight per 5-second window, url and ip, re-emitted whenever it grows."""
    counts = error_windows(error_requests(_log_lines(spark, log_dir, max_files)))
    writer = BatchLog(out_dir, gather=True)
    return start_batches(counts.select(*WINDOW_COUNT_COLUMNS), writer, checkpoint,
                         "update", available_now)


def start_file_bursts(
    spark: SparkSession, log_dir: str, out_dir: str, checkpoint: str,
    max_files: int | None = 16, threshold: int = 5, available_now: bool = False,
) -> StreamingQuery:
    """Burst rule on a stream: 5-second windows sliding by one second, count above ``threshold``."""
    counts = error_windows(error_requests(_log_lines(spark, log_dir, max_files)),
                           slide="1 second")
    bursts = counts.where(F.col("error_count") > threshold).select(*WINDOW_COUNT_COLUMNS)
    writer = BatchLog(out_dir, gather=True)
    return start_batches(bursts, writer, checkpoint, "update", available_now)


def start_file_error_count(
    spark: SparkSession, log_dir: str, out_dir: str, checkpoint: str,
    max_files: int | None = 16, available_now: bool = False, echo: int = 1,
) -> StreamingQuery:
    """Running count of GET-over-HTTP/1.1 errors, the whole result re-emitted each trigger."""
    return start_error_count(_log_lines(spark, log_dir, max_files), out_dir, checkpoint, available_now, echo)


def start_alert_table(
    spark: SparkSession, log_dir: str, table_dir: str, checkpoint: str,
    max_files: int | None = 16, threshold: int = 1, available_now: bool = False,
) -> StreamingQuery:
    """Merge re-emitted alerts into a current alert table keyed by window, url and ip."""
    alerts = line_alerts(_log_lines(spark, log_dir, max_files), threshold)
    return start_batches(alerts, alert_table(table_dir), checkpoint, "update", available_now)


def start_forward_to_kafka(
    spark: SparkSession, log_dir: str, topic: str, checkpoint: str,
    options: dict[str, str] | None = None, outbox: str | None = None,
    max_files: int | None = 16, available_now: bool = False,
) -> StreamingQuery:
    """Send each line of new log files to ``topic`` as a keyless UTF-8 record."""
    records = to_kafka_records(_log_lines(spark, log_dir, max_files), topic)
    return start_publish(records, checkpoint, options, outbox, available_now)


def start_record_alerts(
    records: DataFrame, out_dir: str, checkpoint: str, threshold: int = 1, mode: str = EXACT,
    time_col: str = "record_time", watermark: str | None = None, available_now: bool = False,
    echo: int = 0, topic: str = LOG_TOPIC,
) -> StreamingQuery:
    """The log-topic alert job: windows on arrival (record) time, update output, alert log.

    Without ``watermark`` every window is kept in state for good; with one,
    windows older than the watermark are evicted.
    """
    alerts = record_alerts(records, threshold, mode, time_col, topic, watermark)
    return start_batches(alerts, alert_log(out_dir, echo), checkpoint, "update", available_now,
                         evicted=watermark is not None)


def start_record_frequency(
    records: DataFrame, keys: Sequence[str], out_dir: str, checkpoint: str,
    available_now: bool = False, topic: str = LOG_TOPIC,
) -> StreamingQuery:
    """Running requests, errors and error rate per key; complete output each trigger."""
    requests = parse_requests(log_lines(records, topic), "line", where=lambda f: f["parsed"],
                              fields=(*keys, "status"))
    rates = error_frequency(requests, keys).select(*frequency_columns(keys))
    writer = BatchLog(out_dir, skip_empty=False, newest_only=True)
    return start_batches(rates, writer, checkpoint, "complete", available_now)


def start_record_ingest(
    records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False,
    topic: str = LOG_TOPIC,
) -> StreamingQuery:
    """Parse each record of ``topic`` once and file it by UTC day of its record time.

    Requests go to ``out_dir/requests``, everything else to ``out_dir/quarantine``.  A
    retried batch replaces its own rows in both.
    """
    parsed = parse_requests(log_lines(records, topic), "line", keep=("partition", "offset", "record_time", "line"))
    dated = parsed.drop("wrapper").withColumn("log_date", F.to_date("record_time"))

    def file_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for table, rows in (("requests", F.col("parsed")), ("quarantine", ~F.col("parsed"))):
                write_batch(batch.where(rows).hint("rebalance", "log_date"), f"{out_dir}/{table}", batch_id,
                            by=("log_date",))
        finally:
            batch.unpersist()

    return start_batches(dated, file_batch, checkpoint, "append", available_now)


INCIDENT_KEYS = ("url", "ip")
INCIDENT_PARTS = "url string, ip string, start bigint, end bigint, error_count bigint"
#: Microseconds between errors of one incident, and between the stretches that are joined first.
INCIDENT_GAP, INCIDENT_STRETCH = 5_000_000, 600_000_000


def incident_table(table_dir: str) -> MergedTable:
    """Runs of errors per URL and client, as parts in epoch microseconds (``INCIDENT_PARTS``)."""
    return MergedTable(table_dir, lambda parts: error_runs(parts, INCIDENT_KEYS, INCIDENT_GAP, INCIDENT_STRETCH))


def start_record_incidents(
    records: DataFrame, table_dir: str, checkpoint: str, available_now: bool = False,
    topic: str = LOG_TOPIC,
) -> StreamingQuery:
    """Join the topic's errors into incidents: unbroken runs of failures of a client on a URL.

    No error is too late: the incident table joins runs however they arrive.
    """
    arrived = F.unix_micros("record_time")
    parts = record_errors(records, topic=topic).select(
        *INCIDENT_KEYS, arrived.alias("start"), arrived.alias("end"), F.col("weight").cast("bigint").alias("error_count"))
    return start_batches(parts, incident_table(table_dir), checkpoint, "append", available_now)


SIGN_IN_ORDER = ("record_time", "partition", "offset")
BREAK_INS = ("url string, ip string, record_time timestamp, partition int, offset bigint, "
             "refusals bigint, first_refusal timestamp")


def break_in_table(table_dir: str, refused: int = 5) -> DerivedTable:
    """Successful sign-ins after more than ``refused`` refusals (``BREAK_INS``)."""
    return DerivedTable(table_dir, ("url", "ip"), lambda events: break_ins(events, ("url", "ip"), SIGN_IN_ORDER, refused))


def start_record_break_ins(
    records: DataFrame, table_dir: str, checkpoint: str, refused: int = 5, available_now: bool = False,
    topic: str = LOG_TOPIC,
) -> StreamingQuery:
    """Watch for clients whose sign-ins (POST) were refused (401) again and again until one succeeded."""
    posts = parse_requests(
        log_lines(records, topic), "line", keep=SIGN_IN_ORDER, fields=("url", "ip", "status"),
        where=lambda f: f["parsed"] & (f["method"] == "POST") & ((f["status"] == 401) | (f["status"] < 400)))
    tries = posts.select(*SIGN_IN_ORDER, "url", "ip", (F.col("status") < 400).alias("success"), "weight")
    return start_batches(tries, break_in_table(table_dir, refused), checkpoint, "append", available_now)


def start_record_archive(
    records: DataFrame, archive_dir: str, checkpoint: str, available_now: bool = False,
    topic: str = LOG_TOPIC,
) -> StreamingQuery:
    """Append every decoded line of the log topic to a text archive (tombstones skipped)."""
    lines = log_lines(records, topic).where(F.col("line").isNotNull())
    return start_text_archive(lines, archive_dir, checkpoint, value="line",
                              available_now=available_now)


def start_error_count(lines: DataFrame, out_dir: str, checkpoint: str,
                      available_now: bool = False, echo: int = 1) -> StreamingQuery:
    """Running count of GET-over-HTTP/1.1 errors in ``lines``, printed and logged whole on every trigger."""
    writer = BatchLog(out_dir, text_column="error_count", echo=echo, skip_empty=False, gather=True, newest_only=True)
    return start_batches(get_error_count(lines), writer, checkpoint, "complete", available_now)


def start_socket_error_count(spark: SparkSession, host: str = "localhost",
                             port: int = 9999) -> StreamingQuery:
    """Running error count of the TCP feed, printed whole on every trigger.

    No checkpoint: the socket source cannot replay, so a restart counts from zero.
    """
    return start_console(get_error_count(read_socket_lines(spark, host, port)), "complete")


__all__ = [
    "ALERT_COLUMNS",
    "alert_log",
    "alert_table",
    "start_alert_table",
    "start_batches",
    "start_clock_skew_log",
    "start_error_count",
    "start_file_alerts",
    "start_file_bursts",
    "start_file_error_count",
    "start_file_window_counts",
    "start_forward_to_kafka",
    "start_record_alerts",
    "start_record_archive",
    "start_record_break_ins",
    "start_record_frequency",
    "start_record_incidents",
    "start_record_ingest",
    "start_socket_error_count",
]
