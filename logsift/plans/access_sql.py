"""The access-log jobs of ``logsift.plans.access`` restated as SQL (DuckDB dialect).

Each statement reads a view ``access_lines`` and states, from the regular
expressions alone, what its job returns; tests run both and compare the rows.
Times come out as UTC.  The SQL parses the text its own way (one regex call per
field, RE2 with explicit ASCII classes), so a bug in the Spark parser cannot
hide behind the same bug here.
"""

from __future__ import annotations

# Repeat wrapper, combined-format line and GET-over-HTTP/1.1 status, in RE2 syntax.
_WRAPPER = r"'^(.+) message repeated ([0-9]+) times: \[ (.+)\]'"
_COMBINED = (
    r"""'^([0-9]+(?:\.[0-9]+){3}) - - \[([^\]]+)\] "([A-Za-z0-9_]+) ([^\t\n\x0B\f\r ]+) """
    r"""HTTP/[0-9.]+" ([0-9]{3}) ([^\t\n\x0B\f\r ]+) "([^"]*)" "([^"]*)"'"""
)
_GET_STATUS = r"""'"GET .* HTTP/1.1" ([0-9]{3})'"""

# Lines with their repeat weights (exact and one-short) and read lines.
_WEIGHTED = f"""
raw AS (
  SELECT file_name, line_no, value,
         coalesce(regexp_matches(value, {_WRAPPER}), false) AS wrapper,
         try_cast(regexp_extract(value, {_WRAPPER}, 2) AS HUGEINT) AS n
  FROM access_lines
),
weighted AS (
  SELECT file_name, line_no, value, wrapper,
         CAST(CASE WHEN wrapper AND n BETWEEN 1 AND 2147483647 THEN n ELSE 1 END AS INTEGER) AS weight,
         CAST(CASE WHEN wrapper AND n BETWEEN 1 AND 2147483647 THEN greatest(n - 1, 1) ELSE 1 END
              AS INTEGER) AS legacy_weight,
         CASE WHEN wrapper
              THEN regexp_extract(value, {_WRAPPER}, 1) || ' ' || regexp_extract(value, {_WRAPPER}, 3)
              ELSE value END AS line,
         CASE WHEN wrapper THEN regexp_extract(value, {_WRAPPER}, 3) ELSE value END AS body_line
  FROM raw
)"""

# Every line as a request record.
_REQUESTS = _WEIGHTED + f""",
matched AS (
  SELECT *, coalesce(regexp_matches(line, {_COMBINED}), false) AS parsed FROM weighted
),
requests AS (
  SELECT file_name, line_no, value, wrapper, weight, legacy_weight, parsed,
    CASE WHEN parsed THEN regexp_extract(line, {_COMBINED}, 1) END AS ip,
    CASE WHEN parsed THEN try_strptime(regexp_extract(line, {_COMBINED}, 2), '%d/%b/%Y:%H:%M:%S %z')
         END AS event_time,
    CASE WHEN parsed THEN regexp_extract(line, {_COMBINED}, 3) END AS method,
    CASE WHEN parsed THEN regexp_extract(line, {_COMBINED}, 4) END AS url,
    CASE WHEN parsed THEN CAST(regexp_extract(line, {_COMBINED}, 5) AS INTEGER) END AS status,
    CASE WHEN parsed AND regexp_matches(regexp_extract(line, {_COMBINED}, 6), '^[0-9]+$')
         THEN try_cast(regexp_extract(line, {_COMBINED}, 6) AS BIGINT) END AS size,
    CASE WHEN parsed THEN regexp_extract(line, {_COMBINED}, 7) END AS referer,
    CASE WHEN parsed THEN regexp_extract(line, {_COMBINED}, 8) END AS user_agent
  FROM matched
),
errors AS (
  SELECT *, epoch_us(event_time) AS us FROM requests WHERE parsed AND status >= 400
)"""

PARSE_ACCESS_LOG_SQL = f"""WITH {_REQUESTS}
SELECT file_name, line_no, ip, event_time, method, url, status, size, referer, user_agent,
       parsed, weight
FROM requests"""

NORMALIZE_REPEAT_LINES_SQL = f"""WITH {_WEIGHTED}
SELECT file_name, line_no, weight, line FROM weighted"""

UNWRAP_REPEATS_BODY_ONLY_SQL = f"""WITH {_WEIGHTED}
SELECT file_name, line_no, weight, body_line AS line FROM weighted"""

EXPAND_REPEATS_SQL = f"""WITH {_WEIGHTED}
SELECT file_name, line_no, line FROM weighted, range(weight)"""

EXPAND_REPEATS_LEGACY_SQL = f"""WITH {_WEIGHTED}
SELECT file_name, line_no, line FROM weighted, range(legacy_weight)"""

GET_STATUS_LINES_SQL = f"""
SELECT file_name, line_no,
       coalesce(try_cast(regexp_extract(value, {_GET_STATUS}, 1) AS INTEGER), 0) AS status
FROM access_lines"""

ERROR_TOTAL_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS error_count
FROM access_lines
WHERE coalesce(try_cast(regexp_extract(value, {_GET_STATUS}, 1) AS INTEGER), 0) >= 400"""

REQUEST_TRIPLES_SQL = f"""WITH {_REQUESTS}
SELECT file_name, line_no, coalesce(ip, '') AS ip, coalesce(url, '') AS url,
       coalesce(status, 0) AS status
FROM requests"""

UNPARSED_LINES_SQL = f"""WITH {_REQUESTS}
SELECT file_name, line_no, value FROM requests WHERE NOT parsed"""

ERROR_REQUESTS_SQL = f"""WITH {_REQUESTS}
SELECT file_name, line_no, ip, event_time, method, url, status, weight FROM errors"""

WEIGHTED_ERROR_TOTAL_SQL = f"""WITH {_REQUESTS}
SELECT CAST(count(*) AS BIGINT) AS error_lines, CAST(coalesce(sum(weight), 0) AS BIGINT) AS errors
FROM errors"""


def _windowed(weight: str, keys: str, having: str) -> str:
    return f"""WITH {_REQUESTS}
SELECT make_timestamp(us // 5000000 * 5000000) AS window_start,
       make_timestamp(us // 5000000 * 5000000 + 5000000) AS window_end,
       {keys}, CAST(sum({weight}) AS BIGINT) AS error_count
FROM errors WHERE us IS NOT NULL
GROUP BY us // 5000000, {keys}
{having}"""


def _alerts(weight: str, threshold: int) -> str:
    counts = _windowed(weight, "url, ip", f"HAVING sum({weight}) > {threshold}")
    return f"""SELECT window_start, window_end, url, ip, error_count,
       '[' || strftime(window_start, '%Y-%m-%d %H:%M:%S') || '] ALERTE: ' || error_count
       || ' erreurs pour ' || url || ' par ' || ip AS line
FROM ({counts})"""


WINDOW_COUNTS_SQL = _windowed("weight", "url, ip", "")
FILE_ERROR_ALERTS_SQL = _alerts("weight", 1)
FILE_ERROR_ALERTS_LEGACY_SQL = _alerts("legacy_weight", 1)
ERROR_ALERTS_README_THRESHOLD_SQL = _alerts("weight", 5)
IP_WINDOW_ALERTS_SQL = _windowed("weight", "ip", "HAVING sum(weight) > 1")

ERROR_BURSTS_SQL = f"""WITH {_REQUESTS},
per_second AS (
  SELECT url, ip, us // 1000000 AS sec, sum(weight) AS w
  FROM errors WHERE us IS NOT NULL GROUP BY url, ip, us // 1000000
),
recent AS (
  SELECT url, ip, sec,
         sum(w) OVER (PARTITION BY url, ip ORDER BY sec RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)
           AS error_count
  FROM per_second
)
SELECT url, ip, make_timestamp(sec * 1000000) AS second, CAST(error_count AS BIGINT) AS error_count
FROM recent WHERE error_count > 5"""


def _frequency(keys: str) -> str:
    return f"""WITH {_REQUESTS}
SELECT {keys}, CAST(sum(weight) AS BIGINT) AS requests,
       CAST(sum(CASE WHEN status >= 400 THEN weight ELSE 0 END) AS BIGINT) AS errors,
       sum(CASE WHEN status >= 400 THEN weight ELSE 0 END) / sum(weight) AS error_rate
FROM requests WHERE parsed GROUP BY {keys}"""


ERROR_FREQUENCY_IP_SQL = _frequency("ip")
ERROR_FREQUENCY_URL_SQL = _frequency("url")
ERROR_FREQUENCY_IP_URL_SQL = _frequency("ip, url")

ERROR_RATE_PER_SERVER_HOUR_SQL = f"""WITH {_REQUESTS}
SELECT string_split(file_name, '/')[-2] AS server, date_trunc('hour', event_time) AS hour,
       CAST(sum(weight) AS BIGINT) AS requests,
       CAST(sum(CASE WHEN status >= 400 THEN weight ELSE 0 END) AS BIGINT) AS errors,
       sum(CASE WHEN status >= 400 THEN weight ELSE 0 END) / sum(weight) AS error_rate
FROM requests WHERE parsed AND event_time IS NOT NULL
GROUP BY server, hour"""

LATE_LINES_PER_FILE_SQL = f"""WITH {_REQUESTS},
failures AS (
  SELECT r.file_name, a.file_mtime, r.weight, epoch(r.event_time) AS second
  FROM requests r JOIN (SELECT DISTINCT file_name, line_no, file_mtime FROM access_lines) a
    USING (file_name, line_no)
  WHERE r.parsed AND r.status >= 400 AND r.event_time IS NOT NULL
),
files AS (SELECT file_name, max(file_mtime) AS file_mtime, max(second) AS newest FROM failures GROUP BY file_name),
cutoffs AS (
  SELECT f.file_name, f.file_mtime,
         (SELECT max(e.newest) FROM files e WHERE e.file_mtime < f.file_mtime) - 10 AS cutoff
  FROM files f
)
SELECT t.file_name, c.file_mtime, CAST(count(*) AS BIGINT) AS error_lines,
       CAST(count(*) FILTER (WHERE floor(t.second / 5) * 5 + 5 <= c.cutoff) AS BIGINT) AS late_lines,
       CAST(coalesce(sum(t.weight) FILTER (WHERE floor(t.second / 5) * 5 + 5 <= c.cutoff), 0) AS BIGINT) AS late_requests
FROM failures t JOIN cutoffs c USING (file_name)
GROUP BY t.file_name, c.file_mtime"""

URL_ERROR_SPIKES_SQL = f"""WITH {_REQUESTS},
lines AS (
  SELECT DISTINCT file_name, line_no, url, ip, weight, date_trunc('hour', timezone('UTC', event_time)) AS hour
  FROM requests WHERE parsed AND status >= 400 AND event_time IS NOT NULL
),
hours AS (
  SELECT url, hour, sum(weight) AS errors, count(DISTINCT ip) AS clients FROM lines GROUP BY url, hour
),
usual AS (
  SELECT h.*, coalesce((SELECT sum(b.errors) FROM hours b WHERE b.url = h.url
                        AND b.hour < h.hour AND b.hour >= h.hour - INTERVAL 24 HOUR), 0) / 24 AS usual
  FROM hours h
)
SELECT url, timezone('UTC', hour) AS hour_start, CAST(errors AS BIGINT) AS error_count,
       CAST(usual AS DOUBLE) AS usual_count, clients
FROM usual WHERE errors > 5 AND errors > 3 * usual"""

CLIENT_VISITS_SQL = f"""WITH {_REQUESTS},
lines AS (
  SELECT DISTINCT file_name, line_no, ip, event_time, status, weight
  FROM requests WHERE parsed AND event_time IS NOT NULL
),
gaps AS (
  SELECT *, epoch(event_time) - lag(epoch(event_time)) OVER (PARTITION BY ip ORDER BY event_time) AS gap FROM lines
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE gap > 1800) OVER (
    PARTITION BY ip ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS visit
  FROM gaps
),
ends AS (SELECT *, max(event_time) OVER (PARTITION BY ip, visit) AS visit_end FROM numbered)
SELECT ip, min(event_time) AS visit_start, visit_end, CAST(sum(weight) AS BIGINT) AS requests,
       CAST(coalesce(sum(weight) FILTER (WHERE status >= 400), 0) AS BIGINT) AS errors,
       bool_or(status >= 400 AND event_time = visit_end) AS ended_in_error
FROM ends GROUP BY ip, visit, visit_end"""

PARSE_QUALITY_PER_FILE_SQL = f"""WITH {_REQUESTS}
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE parsed) AS BIGINT) AS parsed,
       CAST(count(*) FILTER (WHERE wrapper) AS BIGINT) AS wrappers,
       CAST(count(*) FILTER (WHERE parsed AND event_time IS NULL) AS BIGINT) AS undated,
       CAST(coalesce(sum(weight) FILTER (WHERE parsed), 0) AS BIGINT) AS requests
FROM requests GROUP BY file_name"""

_TIME_TEXT = "strftime(timezone('UTC', event_time), '%d/%b/%Y:%H:%M:%S') || ' +0000'"

RENDER_COMBINED_LINES_SQL = f"""WITH {_REQUESTS}
SELECT file_name, line_no,
       ip || ' - - [' || {_TIME_TEXT} || '] "' || method || ' ' || url || ' HTTP/1.1" '
       || lpad(CAST(status AS VARCHAR), 3, '0') || ' ' || coalesce(CAST(size AS VARCHAR), '-')
       || ' "' || referer || '" "' || user_agent || '"' AS line
FROM requests WHERE parsed AND event_time IS NOT NULL"""

RENDER_SHORT_LINES_SQL = f"""WITH {_REQUESTS}
SELECT file_name, line_no,
       ip || ' - - [' || {_TIME_TEXT} || '] "' || method || ' ' || url || ' HTTP/1.1" '
       || lpad(CAST(status AS VARCHAR), 3, '0') AS line
FROM requests WHERE parsed AND event_time IS NOT NULL"""

# Sliding 5-second windows [k, k + 5 s) for every whole second k, more than five errors.
SLIDING_BURSTS_SQL = f"""WITH {_REQUESTS},
starts AS (
  SELECT url, ip, us // 1000000 - d AS k, weight FROM errors, range(5) AS r(d)
  WHERE us IS NOT NULL
)
SELECT make_timestamp(k * 1000000) AS window_start, make_timestamp((k + 5) * 1000000) AS window_end,
       url, ip, CAST(sum(weight) AS BIGINT) AS error_count
FROM starts GROUP BY k, url, ip HAVING sum(weight) > 5"""

ARCHIVED_LINES_SQL = "SELECT file_name, value FROM access_lines"

# Records a producer sends for each line: no key, the UTF-8 bytes, the profile's topic.
PUBLISHED_RECORDS_SQL = """
SELECT CAST(NULL AS BLOB) AS key, encode(value) AS value,
       (SELECT log_topic FROM broker_profiles WHERE profile = 'prod') AS topic
FROM access_lines"""

SOCKET_ERROR_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS error_count
FROM socket_lines
WHERE coalesce(try_cast(regexp_extract(value, {_GET_STATUS}, 1) AS INTEGER), 0) >= 400"""

_TLS = "upper(security_protocol) IN ('SASL_SSL', 'SSL')"
_SASL = "starts_with(upper(security_protocol), 'SASL_')"
# Backslash and double quote each get a backslash in front.
_QUOTE = r"""regexp_replace({}, '([\\"])', '\\\1', 'g')"""

CONNECTION_OPTIONS_SQL = f"""
SELECT profile, map_from_entries(list_filter([
  {{'key': 'kafka.bootstrap.servers', 'value': bootstrap_servers}},
  {{'key': 'subscribe', 'value': log_topic}},
  {{'key': 'startingOffsets', 'value': 'latest'}},
  {{'key': 'failOnDataLoss', 'value': 'false'}},
  {{'key': 'kafka.security.protocol', 'value': security_protocol}},
  {{'key': 'kafka.ssl.truststore.location', 'value': CASE WHEN {_TLS} THEN truststore_location END}},
  {{'key': 'kafka.ssl.truststore.password', 'value': CASE WHEN {_TLS} THEN truststore_password END}},
  {{'key': 'kafka.ssl.endpoint.identification.algorithm',
    'value': CASE WHEN {_TLS} THEN CASE WHEN endpoint_check = false THEN '' ELSE 'https' END END}},
  {{'key': 'kafka.sasl.mechanism', 'value': CASE WHEN {_SASL} THEN sasl_mechanism END}},
  {{'key': 'kafka.sasl.jaas.config',
    'value': CASE WHEN {_SASL} AND sasl_mechanism = 'PLAIN' AND username IS NOT NULL THEN
      'org.apache.kafka.common.security.plain.PlainLoginModule required username="'
      || {_QUOTE.format('username')} || '" password="'
      || {_QUOTE.format("coalesce(password, '')")} || '";' END}}
], lambda e: e.value IS NOT NULL)) AS options
FROM broker_profiles"""

# Query name -> SQL of its expected result.
ACCESS_SQL = {
    "parse_access_log": PARSE_ACCESS_LOG_SQL,
    "normalize_repeat_lines": NORMALIZE_REPEAT_LINES_SQL,
    "unwrap_repeats_body_only": UNWRAP_REPEATS_BODY_ONLY_SQL,
    "expand_repeats": EXPAND_REPEATS_SQL,
    "expand_repeats_legacy": EXPAND_REPEATS_LEGACY_SQL,
    "get_status_lines": GET_STATUS_LINES_SQL,
    "error_total": ERROR_TOTAL_SQL,
    "request_triples": REQUEST_TRIPLES_SQL,
    "unparsed_lines": UNPARSED_LINES_SQL,
    "error_requests": ERROR_REQUESTS_SQL,
    "weighted_error_total": WEIGHTED_ERROR_TOTAL_SQL,
    "window_counts": WINDOW_COUNTS_SQL,
    "file_error_alerts": FILE_ERROR_ALERTS_SQL,
    "file_error_alerts_legacy": FILE_ERROR_ALERTS_LEGACY_SQL,
    "error_alerts_readme_threshold": ERROR_ALERTS_README_THRESHOLD_SQL,
    "ip_window_alerts": IP_WINDOW_ALERTS_SQL,
    "error_bursts": ERROR_BURSTS_SQL,
    "error_frequency_ip": ERROR_FREQUENCY_IP_SQL,
    "error_frequency_url": ERROR_FREQUENCY_URL_SQL,
    "error_frequency_ip_url": ERROR_FREQUENCY_IP_URL_SQL,
    "parse_quality_per_file": PARSE_QUALITY_PER_FILE_SQL,
    "error_rate_per_server_hour": ERROR_RATE_PER_SERVER_HOUR_SQL,
    "late_lines_per_file": LATE_LINES_PER_FILE_SQL,
    "url_error_spikes": URL_ERROR_SPIKES_SQL,
    "client_visits": CLIENT_VISITS_SQL,
    "render_combined_lines": RENDER_COMBINED_LINES_SQL,
    "render_short_lines": RENDER_SHORT_LINES_SQL,
}
