"""Structured Streaming jobs over log files, the log topic and the TCP feed."""

from logsift.streaming.jobs import (
    alert_log,
    alert_table,
    start_alert_table,
    start_batches,
    start_file_alerts,
    start_file_bursts,
    start_file_error_count,
    start_file_window_counts,
    start_forward_to_kafka,
    start_record_alerts,
    start_record_archive,
    start_record_frequency,
    start_socket_error_count,
)

__all__ = [
    "alert_log",
    "alert_table",
    "start_alert_table",
    "start_batches",
    "start_file_alerts",
    "start_file_bursts",
    "start_file_error_count",
    "start_file_window_counts",
    "start_forward_to_kafka",
    "start_record_alerts",
    "start_record_archive",
    "start_record_frequency",
    "start_socket_error_count",
]
