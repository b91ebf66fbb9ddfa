"""Command line: run a batch job or start a streaming job.

    python -m logsift batch file_error_alerts --tables /data/landed --out /data/alerts
    python -m logsift file-alerts --logs '/logs/shop/*/*.log' --out /shared/alerts \
        --checkpoint /shared/ck/alerts
    python -m logsift kafka-alerts --tables /data/landed --profile prod \
        --out /shared/kafka-alerts --checkpoint /shared/ck/kafka
    python -m logsift watch-files window-counts --logs '/logs/shop/*/*.log' \
        --out /shared/counts --checkpoint /shared/ck/counts
    python -m logsift watch-topic incidents --tables /data/landed \
        --out /shared/incidents --checkpoint /shared/ck/incidents
    python -m logsift forward --logs '/logs/shop/*/*.log' --tables /data/landed \
        --checkpoint /shared/ck/forward
    python -m logsift socket-count --host localhost --port 9999

On a cluster: ``spark-submit --py-files logsift.zip logsift/__main__.py batch ...``.
"""

from __future__ import annotations

import argparse
import sys

from logsift import streaming
from logsift.plans import access, feeds, kafka, reports
from logsift.session import build_session, use_utc
from logsift.sources import profile_options, read_kafka, read_table
from logsift.sources.kafka import masked
from logsift.streaming import jobs

BATCH_MODULES = (access, kafka, feeds, reports)

#: Jobs over a folder of log files: (spark, logs, out, checkpoint, max_files, available_now).
FILE_JOBS = {
    "window-counts": jobs.start_file_window_counts,
    "bursts": jobs.start_file_bursts,
    "error-count": jobs.start_file_error_count,
    "alert-table": jobs.start_alert_table,
    "clock-skew": jobs.start_clock_skew_log,
}

#: Jobs over the log topic: (records, out, checkpoint, topic).
TOPIC_JOBS = {
    "ingest": jobs.start_record_ingest,
    "archive": jobs.start_record_archive,
    "incidents": jobs.start_record_incidents,
    "break-ins": jobs.start_record_break_ins,
    "frequency-ip": lambda records, *where, topic: jobs.start_record_frequency(records, ("ip",), *where, topic=topic),
    "frequency-url": lambda records, *where, topic: jobs.start_record_frequency(records, ("url",), *where, topic=topic),
}


def _batch_jobs() -> dict:
    """Batch jobs by name: the public (spark, tables_dir) functions of the plan modules."""
    jobs = {}
    for module in BATCH_MODULES:
        for name in getattr(module, "__all__", ()):
            job = getattr(module, name)
            if callable(job) and name not in ("connect_options", "redacted", "topic_stream"):
                jobs[name] = job
    return jobs


def _batch_job(name: str):
    job = _batch_jobs().get(name)
    if job is None:
        raise SystemExit(f"no batch job named {name!r}; `python -m logsift jobs` lists them")
    return job


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logsift", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    sub.add_parser("jobs", help="list the batch jobs")

    batch = sub.add_parser("batch", help="run one batch job over landed tables")
    batch.add_argument("job")
    batch.add_argument("--tables", required=True, help="folder with the landed tables")
    batch.add_argument("--out", help="write the result to this new Parquet folder (default: show it)")

    files = sub.add_parser("file-alerts", help="alert stream over a folder of log files")
    files.add_argument("--threshold", type=int, default=1)
    files.add_argument("--watermark", help='e.g. "10 seconds"; default keeps all windows')

    watch_files = sub.add_parser("watch-files", help="another streaming job over a folder of log files")
    watch_files.add_argument("job", choices=sorted(FILE_JOBS))
    for command in (files, watch_files):
        command.add_argument("--out", required=True)

    forward = sub.add_parser("forward", help="send the lines of new log files to the log topic")
    for command in (files, watch_files, forward):
        command.add_argument("--logs", required=True, help="folder or glob of log files")
        command.add_argument("--checkpoint", required=True)
        command.add_argument("--max-files", type=int, default=16)
        command.add_argument("--available-now", action="store_true", help="work off the backlog and stop")

    topic = sub.add_parser("kafka-alerts", help="alert stream over the Kafka log topic")
    topic.add_argument("--watermark", help='e.g. "1 hour"; default keeps all windows in state')
    topic.add_argument("--echo", type=int, default=20, help="alert lines printed per batch")

    watch_topic = sub.add_parser("watch-topic", help="another streaming job over the Kafka log topic")
    watch_topic.add_argument("job", choices=sorted(TOPIC_JOBS))
    for command in (topic, watch_topic):
        command.add_argument("--out", required=True)
        command.add_argument("--checkpoint", required=True)
        command.add_argument("--max-offsets", type=int)
    for command in (topic, watch_topic, forward):
        command.add_argument("--tables", required=True, help="folder with broker_profiles")
        command.add_argument("--profile", default="prod")

    feed = sub.add_parser("socket-count", help="running error count of a TCP line feed")
    feed.add_argument("--host", default="localhost")
    feed.add_argument("--port", type=int, default=9999)
    return parser


def _start(spark, args) -> list:
    """The streaming queries of a command."""
    if args.command == "socket-count":
        return [streaming.start_socket_error_count(spark, args.host, args.port)]
    if args.command == "watch-files":
        return [FILE_JOBS[args.job](spark, args.logs, args.out, args.checkpoint, args.max_files,
                                    available_now=args.available_now)]
    if args.command == "file-alerts":
        queries = [streaming.start_file_alerts(
            spark, args.logs, args.out, args.checkpoint, args.max_files, args.threshold,
            watermark=args.watermark, available_now=args.available_now)]
        if args.watermark:  # keep the errors that the alerts leave out
            queries.append(jobs.start_clock_skew_log(
                spark, args.logs, f"{args.out}/clock-skew", f"{args.checkpoint}-clock-skew", args.max_files,
                available_now=args.available_now))
        return queries
    options = profile_options(read_table(spark, args.tables, "broker_profiles"), args.profile)
    if args.command == "forward":
        return [streaming.start_forward_to_kafka(
            spark, args.logs, options["subscribe"], args.checkpoint, options, max_files=args.max_files,
            available_now=args.available_now)]
    records = read_kafka(spark, options, max_offsets_per_trigger=args.max_offsets,
                         min_partitions=spark.sparkContext.defaultParallelism)
    if args.command == "watch-topic":
        return [TOPIC_JOBS[args.job](records, args.out, args.checkpoint, topic=options["subscribe"])]
    return [streaming.start_record_alerts(
        records, args.out, args.checkpoint, watermark=args.watermark, echo=args.echo, topic=options["subscribe"])]


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in sorted(_batch_jobs().items()):
            print(f"{name:32s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = build_session()
    use_utc(spark)

    if args.command == "batch":
        result = _batch_job(args.job)(spark, args.tables)
        if args.out:
            result.write.parquet(args.out)
        else:
            masked(result).show(50, truncate=False)
        return 0
    for query in _start(spark, args):
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
