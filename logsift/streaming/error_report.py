"""A daily error report with all subtotals, of which only changed days are computed again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsift.operators import parse_errors
from logsift.operators.pages import url_path
from logsift.sinks.batch_log import BATCH_COLUMN, read_batches, stored, write_batch

KEY = ("file_name", "line_no")
REPORT = ("hour_start timestamp, server string, section string, status_class string, error_count bigint, "
          "clients bigint, log_date date")

# A client is counted once per combination: first one row per client and combination, then a count of them.
SUBTOTALS_SQL = """
SELECT hour_start, server, section, status_class,
       CAST(sum(errors) AS BIGINT) AS error_count, count(*) AS clients, log_date
FROM (SELECT log_date, hour_start, server, section, status_class, ip, sum(weight) AS errors
      FROM {errors}
      GROUP BY log_date, ip, CUBE (hour_start, server, section, status_class))
GROUP BY log_date, hour_start, server, section, status_class
"""


def dated_errors(lines: DataFrame) -> DataFrame:
    """Errors of log lines with what the report groups them by."""
    errors = parse_errors(lines, "value", keep=KEY, fields=("ip", "event_time", "url", "status"))
    folder = F.try_element_at(F.split("file_name", "/"), F.lit(-2))
    return errors.where("event_time IS NOT NULL").select(
        *KEY, F.to_date("event_time").alias("log_date"), F.date_trunc("hour", "event_time").alias("hour_start"),
        F.coalesce(folder, F.lit("")).alias("server"), F.substring_index(url_path(F.col("url")), "/", 2).alias("section"),
        F.concat(F.substring(F.col("status").cast("string"), 1, 1), F.lit("xx")).alias("status_class"), "ip", "weight")


def start_error_report(lines: DataFrame, folder: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the report in ``folder`` up to date with new lines (file_name, line_no, value).

    Errors are kept by day, and the days that a batch brings errors of are summed up again.  A
    line that arrives twice counts once, also in different batches.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.hint("rebalance", "log_date"), f"{folder}/errors", batch_id, by=("log_date",))
            days = batch.select("log_date").distinct()
            if days.isEmpty():
                return
            # One row per day: small enough to send everywhere, which also skips other days' files.
            every = read_batches(batch.sparkSession, f"{folder}/errors").where(F.col(BATCH_COLUMN) <= batch_id)
            changed = every.join(F.broadcast(days), "log_date", "left_semi").drop(BATCH_COLUMN).dropDuplicates(KEY)
            (batch.sparkSession.sql(SUBTOTALS_SQL, errors=changed).hint("rebalance", "log_date").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("log_date").parquet(f"{folder}/report"))
        finally:
            batch.unpersist()

    stream = dated_errors(lines).writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return (stream.trigger(availableNow=True) if available_now else stream).start()


def read_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report; a NULL in hour, server, section or status class means all of them."""
    report = stored(spark, f"{folder}/report")
    report = spark.createDataFrame([], REPORT) if report is None else report
    return report.select(F.col("log_date").cast("date").alias("log_date"), "hour_start", "server", "section", "status_class",
                         "error_count", "clients")
