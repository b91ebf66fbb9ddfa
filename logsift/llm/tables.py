"""Reading corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.sinks.outputs import staged
from logsift.sources import read_table

__all__ = ["read_corpus", "staged"]

#: Bytes of text that a Python worker gets at once; a longer text comes alone.
BATCH_BYTES = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A corpus table.

    Unless the session limits the bytes of an Arrow batch itself, it does so from now on, as
    thousands of long texts would not fit a Python worker.  Results don't depend on it.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return read_table(spark, tables_dir, name)
