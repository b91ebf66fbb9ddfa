"""Line layouts understood by the engine.

Every pattern starts with the ``(?d)`` flag (Java UNIX_LINES) so that ``.``
stops only at ``\\n``: carriage returns and other Unicode line separators inside a
log line are ordinary characters, as they are for the log shippers that write
these lines.  Character classes (``\\w``, ``\\S``, ``[0-9]``) are ASCII.
"""

# "message repeated N times" wrapper that syslog-style shippers write for a run
# of identical lines: group 1 is the prefix (client address or a syslog tag),
# group 2 the repeat count, group 3 the repeated line, up to the last "]".
REPEAT_WRAPPER = r"(?d)^(.+) message repeated ([0-9]+) times: \[ (.+)\]"

# Literal text every wrapper contains; a cheap test that skips the regex for
# ordinary lines.
REPEAT_MARKER = " message repeated "

# Status of a GET request over HTTP/1.1, searched anywhere in the line, as the
# simple socket analyzer reads it: greedy, unanchored, the dot in "1.1" is any
# character and digits after the third are ignored.
GET_STATUS = r'(?d)"GET .* HTTP/1.1" ([0-9]{3})'

# Combined log format, anchored at the first character; text after the agent is
# ignored.  Groups: 1 ip, 2 time, 3 method, 4 url, 5 status, 6 size,
# 7 referer, 8 user agent.
COMBINED = (
    r'(?d)^([0-9]+(?:\.[0-9]+){3}) - - \[([^\]]+)\] "(\w+) (\S+) HTTP/[0-9.]+" '
    r'([0-9]{3}) (\S+) "([^"]*)" "([^"]*)"'
)

# Time stamp inside the brackets, e.g. 16/Jun/2025:12:00:00 +0000.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Text of one alert: window start, error count, url, client address.
ALERT_TEMPLATE = "[%s] ALERTE: %d erreurs pour %s par %s"
ALERT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Largest repeat count a wrapper may claim (a 32-bit signed integer).
MAX_REPEAT = 2147483647
