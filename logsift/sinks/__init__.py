"""Where results go: retry-safe batch logs, merged tables, archives, Kafka, console."""

from logsift.sinks.batch_log import BatchLog, latest_batch, read_batches
from logsift.sinks.merged_table import DerivedTable, MergedTable
from logsift.sinks.outputs import (
    append_archive,
    publish,
    replay_archive,
    start_console,
    start_publish,
    start_text_archive,
    to_kafka_records,
    write_table,
)

__all__ = [
    "BatchLog",
    "DerivedTable",
    "MergedTable",
    "append_archive",
    "latest_batch",
    "publish",
    "read_batches",
    "replay_archive",
    "start_console",
    "start_publish",
    "start_text_archive",
    "to_kafka_records",
    "write_table",
]
