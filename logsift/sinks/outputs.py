"""Text archives, the Kafka producer side, tables and the console."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsift.session import run_dir
from logsift.sources.files import LINE_SEP
from logsift.sources.kafka import producer_options


def append_archive(lines: DataFrame, path: str, group: str = "file_name",
                   value: str = "value") -> None:
    """Append lines to a text archive, one folder per ``group`` value (e.g. source file).

    Lines end with "\\n" only, so carriage returns, blanks and empty lines
    are stored as they are.  A group's lines go to one new file, however many tasks read
    them, so that a replay of a large archive does not meet ever more and smaller files.
    """
    (lines.select(group, value).repartition(group).write.mode("append").partitionBy(group)
     .option("lineSep", LINE_SEP).text(path))


def replay_archive(
    spark: SparkSession, path: str, max_files: int | None = None, group: str = "file_name"
) -> DataFrame:
    """Stream an archive back as (group, value), at most ``max_files`` files per trigger."""
    reader = spark.readStream.option("lineSep", LINE_SEP)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(path).select(group, "value")


def start_text_archive(lines: DataFrame, path: str, checkpoint: str, value: str = "value",
                       available_now: bool = False) -> StreamingQuery:
    """Stream lines into a text archive; the checkpoint keeps each line written once."""
    writer = (lines.select(F.col(value).alias("value")).writeStream.format("text")
              .option("lineSep", LINE_SEP).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def to_kafka_records(lines: DataFrame, topic: str, value: str = "value") -> DataFrame:
    """Producer records: no key, the line's UTF-8 bytes as value, the given topic."""
    return lines.select(
        F.lit(None).cast("binary").alias("key"),
        F.col(value).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish(records: DataFrame, options: dict[str, str] | None = None,
            path: str | None = None) -> None:
    """Send records to Kafka with the profile's connection settings.

    With ``path`` instead, the records are landed as Parquet (an outbox to
    publish later, or a dry run where no broker is reachable).
    """
    if path is not None:
        records.write.mode("append").parquet(path)
        return
    records.write.format("kafka").options(**producer_options(options or {})).save()


def start_publish(records: DataFrame, checkpoint: str, options: dict[str, str] | None = None,
                  path: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Stream records to Kafka (or to a Parquet outbox at ``path``), checkpointed.

    The checkpoint keeps a restart from reading any input file again.  Spark's
    Kafka sink is at-least-once: a micro-batch that fails midway is sent again,
    so consumers that must not double count key on the line's origin.  The
    Parquet outbox is exactly-once."""
    writer = records.writeStream.option("checkpointLocation", checkpoint)
    if path is not None:
        writer = writer.format("parquet").option("path", path)
    else:
        writer = writer.format("kafka").options(**producer_options(options or {}))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the written table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again.

    This cuts the lineage: a lost executor costs only the tasks it was running, and
    no later stage repeats the work behind ``df``.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def start_console(df: DataFrame, output_mode: str = "complete") -> StreamingQuery:
    """Print the result table on every trigger (no checkpoint: a restart starts over)."""
    return (df.writeStream.format("console").outputMode(output_mode)
            .option("truncate", "false").start())
