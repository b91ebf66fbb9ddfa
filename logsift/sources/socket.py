"""The plain TCP line feed.

Spark's socket source keeps received lines on the driver and cannot replay
them, so it suits a live console view only; for anything that must survive a
restart, land the feed as files and read them with ``read_log_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_socket_lines(spark: SparkSession, host: str = "localhost", port: int = 9999) -> DataFrame:
    """A stream of (value) rows, one per newline-terminated line from host:port."""
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", str(port))
        .load()
    )
