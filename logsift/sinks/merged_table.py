"""Result tables that micro-batches keep up to date without rewriting what they don't touch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.sinks.batch_log import BATCH_COLUMN, read_batches, stored, write_batch

Merge = Callable[[DataFrame], DataFrame]


class MergedTable:
    """``foreachBatch`` writer for results that can be merged in any order, such as maxima or runs.

    Each batch appends its own rows, merged among themselves, and ``read`` merges them with all
    others.  ``merge`` must return the columns it takes, and merging a merged part again must
    change nothing.  Every ``fold_every`` batches the table is stored merged as a whole, so that
    a reader never merges more than that many batches.
    """

    def __init__(self, path: str, merge: Merge, fold_every: int = 100) -> None:
        self.batches, self.folded = f"{path}/batches", f"{path}/folded"
        self.merge = merge
        self.fold_every = fold_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(self.merge(batch).hint("rebalance"), self.batches, batch_id)
        if (batch_id + 1) % self.fold_every == 0:
            rows = self._parts(batch.sparkSession, batch_id)
            if rows is not None:
                write_batch(self.merge(rows).hint("rebalance"), self.folded, batch_id)

    def _parts(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The newest whole (older than ``before`` if given) and the batches after it."""
        folded, batches = stored(spark, self.folded), stored(spark, self.batches)
        if folded is not None and before is not None:
            folded = folded.where(F.col(BATCH_COLUMN) < before)
        newest = folded.agg(F.max(BATCH_COLUMN)).first()[0] if folded is not None else None
        if newest is None or batches is None:
            return None if batches is None else batches.drop(BATCH_COLUMN)
        return batches.where(F.col(BATCH_COLUMN) > newest).unionByName(
            folded.where(F.col(BATCH_COLUMN) == newest)).drop(BATCH_COLUMN)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """The current table; empty with ``schema`` before the first batch with rows."""
        rows = self._parts(spark)
        return spark.createDataFrame([], schema) if rows is None else self.merge(rows)


class DerivedTable:
    """``foreachBatch`` writer for results that depend on a key's whole history, in order.

    A late event can change or withdraw a result, so events are kept, and each batch derives the
    results of the keys that it brings events of anew.  ``read`` takes each key's newest results.
    """

    def __init__(self, path: str, keys: Sequence[str], derive: Merge) -> None:
        self.events, self.results = f"{path}/events", f"{path}/results"
        self.keys = list(keys)
        self.derive = derive

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            write_batch(batch.hint("rebalance"), self.events, batch_id)
            touched = batch.select(*self.keys).distinct()
            history = read_batches(batch.sparkSession, self.events).where(F.col(BATCH_COLUMN) <= batch_id)
            found = self.derive(history.drop(BATCH_COLUMN).join(touched, self.keys, "left_semi"))
            # A key without results is listed too, which withdraws its earlier ones.
            listed = touched.join(found.withColumn("found", F.lit(True)), self.keys, "left")
            write_batch(listed.hint("rebalance"), self.results, batch_id)
        finally:
            batch.unpersist()

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        results = stored(spark, self.results)
        if results is None:
            return spark.createDataFrame([], schema)
        newest = results.groupBy(*self.keys).agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
        return results.where("found").join(newest, [*self.keys, BATCH_COLUMN], "left_semi").drop(BATCH_COLUMN, "found")
