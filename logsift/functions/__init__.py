"""Native Spark column expressions for access-log text."""

from logsift.functions.parsing import (
    REQUEST_FIELDS,
    decode_payload,
    get_status,
    packed_request,
    request_columns,
)
from logsift.functions.rendering import alert_line, combined_line, log_time, short_line, utc_text
from logsift.functions.repeats import (
    EXACT,
    LEGACY,
    is_wrapper,
    repeat_count,
    repeat_weight,
    unwrap,
)

__all__ = [
    "EXACT",
    "LEGACY",
    "REQUEST_FIELDS",
    "alert_line",
    "combined_line",
    "decode_payload",
    "get_status",
    "is_wrapper",
    "log_time",
    "packed_request",
    "repeat_count",
    "repeat_weight",
    "request_columns",
    "short_line",
    "unwrap",
    "utc_text",
]
