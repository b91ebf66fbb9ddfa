"""Session settings and the shared folder that jobs write checkpoints and output to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    app: str = "logsift",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, AQE, no web UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # Streaming state off the JVM heap, checkpointed as changelogs.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions:
        settings[SHUFFLE_PARTITIONS] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Read and write times in UTC (log times carry their own offsets)."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let each task list many files: by default Spark starts one task for every file of a trigger.

    Up to 128 files are listed without a job, which would take longer than they do.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", 128)
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism)


@contextmanager
def few_state_partitions(spark: SparkSession, evicted: bool = False) -> Iterator[None]:
    """Start streams with one state partition per core, or fewer if the session asks for fewer.

    A stream keeps the number of shuffle partitions that it is first started with, and every trigger
    opens and commits each partition's state, however few rows came.  With Spark's default of 200 that
    takes far longer than the work itself.  At least 8 leave room for a cluster that grows later.
    State that a watermark keeps ``evicted`` stays small, and a quarter of the partitions hold it.
    """
    configured = spark.conf.get(SHUFFLE_PARTITIONS)
    wanted = max(8, spark.sparkContext.defaultParallelism) // (4 if evicted else 1)
    spark.conf.set(SHUFFLE_PARTITIONS, min(int(configured), wanted))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, configured)


def shared_root(spark: SparkSession) -> str:
    """Folder for checkpoints, alert logs and landed tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh folder of its own, registered as its
    checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logsift-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
