"""DataFrame-to-DataFrame operators shared by batch and streaming jobs."""

from logsift.operators.alerts import (
    DEFAULT_KEYS,
    error_bursts,
    over_threshold,
    window_counts,
    with_alert_line,
)
from logsift.operators.metrics import (
    error_frequency,
    error_total,
    parse_quality,
    weighted_error_total,
)
from logsift.operators.requests import (
    errors,
    expand_repeats,
    normalize_repeats,
    parse_errors,
    parse_requests,
    request_triples,
    unparsed,
    with_arrival_time,
    with_get_status,
)

__all__ = [
    "DEFAULT_KEYS",
    "error_bursts",
    "error_frequency",
    "error_total",
    "errors",
    "expand_repeats",
    "normalize_repeats",
    "over_threshold",
    "parse_errors",
    "parse_quality",
    "parse_requests",
    "request_triples",
    "unparsed",
    "weighted_error_total",
    "window_counts",
    "with_alert_line",
    "with_arrival_time",
    "with_get_status",
]
