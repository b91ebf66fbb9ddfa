"""Log files and landed tables as DataFrames, in batch or as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lines end at "\n" only, so carriage returns inside or at the end of a line are
# kept as data (Spark's default would also split at "\r").
LINE_SEP = "\n"

#: A ``maxFileAge`` that skips no file.
ANY_AGE = "36500d"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Deal a batch scan over the cluster's cores when most of them would sit idle.

    Parsing is CPU-bound.  A scan of a large table already has many splits and
    passes unchanged; a table stored as a few Parquet row groups would be
    parsed by a few tasks, so it is dealt round-robin over all cores first.
    Only scans with fewer splits than a quarter of the cores are dealt out:
    above that, the shuffle would cost about what the extra cores save.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # a remote (Spark Connect) session exposes neither
        return df
    if 4 * splits > cores:
        return df
    return df.repartition(cores)


def files_per_trigger(files: int, least: int, triggers: int = 16) -> int:
    """How many of ``files`` waiting files a stream should take per trigger to work them off.

    A trigger has a fixed cost, and some of it grows with all files and all state so far.  Small
    backlogs are read ``least`` files at a time; larger ones in at most ``triggers`` triggers, so
    that the time to work them off grows with their lines and not with the square of their files.
    """
    return max(least, -(-files // triggers))


def read_log_files(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files: int | None = None,
    max_file_age: str = ANY_AGE,
) -> DataFrame:
    """Text log files under ``path`` as (file_name, file_mtime, value), one row per line.

    As a stream, new files are picked up oldest first by modification time,
    at most ``max_files`` per micro-batch.  Restored and backfilled files keep their
    old modification times, so files of any age are read.  A ``max_file_age`` skips
    files that much older than the newest one seen, and bounds the list of seen files
    that the stream checkpoints.  ``path`` may be a glob.
    """
    if streaming:
        reader = spark.readStream.option("maxFileAge", max_file_age)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
    else:
        reader = spark.read
    lines = reader.option("lineSep", LINE_SEP).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file_name"),
                        F.col("_metadata.file_modification_time").alias("file_mtime"), "value")
