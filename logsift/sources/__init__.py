"""Where lines come from: log files, landed tables, the Kafka log topic, a TCP feed."""

from logsift.sources.files import LINE_SEP, read_log_files, read_table, spread
from logsift.sources.kafka import (
    KAFKA_SCHEMA,
    LOG_TOPIC,
    connection_options,
    decode_records,
    producer_options,
    profile_options,
    read_kafka,
    read_landed_records,
    redacted,
    topic_records,
)
from logsift.sources.socket import read_socket_lines

__all__ = [
    "KAFKA_SCHEMA",
    "LINE_SEP",
    "LOG_TOPIC",
    "connection_options",
    "decode_records",
    "producer_options",
    "profile_options",
    "read_kafka",
    "read_landed_records",
    "read_log_files",
    "read_socket_lines",
    "read_table",
    "redacted",
    "spread",
    "topic_records",
]
