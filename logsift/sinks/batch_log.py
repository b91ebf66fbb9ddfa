"""Retry-safe micro-batch logs for ``foreachBatch``.

Each micro-batch is written under ``batch_id=N`` with dynamic partition
overwrite, so a batch that Spark replays after a failure replaces its own
output instead of appending a second copy.  Rows are written by the executors;
only a bounded echo reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.sources.files import LINE_SEP

BATCH_COLUMN = "batch_id"
TURN_COLUMN = "turn"
#: Rows of a batch that one task writes to one file where files are gathered.
ROWS_PER_FILE = 100_000


def write_batch(df: DataFrame, path: str, batch_id: int, by: Sequence[str] = (), newest_only: bool = False) -> None:
    """Write one micro-batch, divided by ``by``, in place of an earlier try of the same batch.

    With ``newest_only`` batches take turns in two places, so that each replaces the last but one
    and a reader always finds a finished one.
    """
    rows, place = df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")), BATCH_COLUMN
    if newest_only:
        rows, place = rows.withColumn(TURN_COLUMN, F.lit(batch_id % 2)), TURN_COLUMN
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(place, *by).parquet(path)


class BatchLog:
    """``foreachBatch`` writer: the batch's rows to ``path`` and its text lines to ``text_path``.

    Empty batches are skipped unless ``skip_empty`` is off (a complete-mode
    result is written even when it is empty).  ``echo`` prints up to that many
    values of ``text_column`` per batch on the driver, like a console feed.
    ``gather`` sizes the files to a batch's output, so that a stream of small updates
    does not leave one file per state partition per batch.
    ``newest_only`` keeps only the current result, for complete-mode queries.
    """

    def __init__(
        self,
        path: str,
        text_path: str | None = None,
        text_column: str = "line",
        echo: int = 0,
        skip_empty: bool = True,
        gather: bool = False,
        newest_only: bool = False,
    ) -> None:
        self.path = path
        self.text_path = text_path
        self.text_column = text_column
        self.echo = echo
        self.skip_empty = skip_empty
        self.gather = gather
        self.newest_only = newest_only

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Cache first: the count, the writes and the echo then share one
        # evaluation of the micro-batch instead of re-running its plan each time.
        batch = batch.persist()
        try:
            rows = batch.count()
            if self.skip_empty and not rows:
                return
            # Adaptive execution, which could do this, is off in streams with state.
            out = batch.coalesce(-(-rows // ROWS_PER_FILE) or 1) if self.gather else batch
            write_batch(out, self.path, batch_id, newest_only=self.newest_only)
            if self.text_path:
                (out.select(self.text_column).write.mode("overwrite")
                 .option("lineSep", LINE_SEP).text(f"{self.text_path}/{BATCH_COLUMN}={batch_id}"))
            if self.echo:
                for row in batch.select(self.text_column).limit(self.echo).collect():
                    print(row[0])
                if (more := rows - self.echo) > 0:
                    print(f"... and {more} more")
        finally:
            batch.unpersist()


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before anything was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All logged batches, with their ``batch_id``; empty (with ``schema``) if none yet."""
    batches = stored(spark, path)
    if batches is None:
        if schema is None:
            raise FileNotFoundError(f"no batches at {path}")
        return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} bigint")
    return batches


def latest_batch(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Rows of the newest logged batch: the current result of a complete-mode query."""
    logged = read_batches(spark, path, schema)
    newest = logged.agg(F.max(BATCH_COLUMN)).first()[0]
    return logged.where(F.col(BATCH_COLUMN) == F.lit(newest)).drop(BATCH_COLUMN, TURN_COLUMN)


def latest_total(spark: SparkSession, path: str, column: str = "error_count") -> DataFrame:
    """The newest total of a complete-mode count: one row, 0 before the first batch."""
    newest = latest_batch(spark, path, f"{column} bigint")
    return newest.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint").alias(column))
