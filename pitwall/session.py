"""Spark session and work-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows that one task sorts, about; below the first number another task costs more than it saves.
LEAST_TASK_ROWS, TASK_ROWS = 10_000, 200_000

# Rows of a table that is copied to every executor for a join, at most.
BROADCAST_ROWS = 2_000_000

# Documents that are handed to Python together, at most.
BATCH_DOCUMENTS = 1_000


def build_session(master: str | None = None, app_name: str = "pitwall",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session tuned for these jobs: UTC time, ANSI mode, AQE with skew-join
    splitting, and no web UI. On a cluster pass ``master=None`` and let spark-submit decide."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Uses ``spark.checkpoint.dir`` when the session names one. Only a local-mode session
    without that setting gets a fresh folder of its own under the system temp folder; a
    cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitwall-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint folder for a work table of this run."""
    base = checkpoint_dir(spark)
    return f"{base}/work/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used by Python file functions."""
    return path[len("file:"):] if path.startswith("file:") else path


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Tasks that ``rows`` are dealt to where each sorts all of its rows: one per core, fewer
    for few rows, more for many, so that the memory of a task stays the same."""
    return max(min(spark.sparkContext.defaultParallelism, -(-rows // LEAST_TASK_ROWS)), -(-rows // TASK_ROWS), 1)


def small_batches(spark: SparkSession, rows: int = BATCH_DOCUMENTS) -> None:
    """Let this session hand at most ``rows`` rows at a time to Python; a smaller setting stays.

    Spark's default of 10,000 rows suits short ones. With whole texts, both the executor and
    the Python worker of each task would hold a copy of tens of megabytes, outside the heap.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)


def copied_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked to be copied to every executor in a join, if it has at most ``limit`` rows.

    For short rows, such as one per session, that are joined to laps. The laps are much larger,
    and shuffling them costs more than copying a table that Spark's own threshold finds too large.
    """
    return F.broadcast(df) if df.count() <= limit else df


def materialize_table(df, name: str):
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Like a checkpoint it cuts the lineage and survives lost executors, but later readers
    get Parquet column pruning and filter pushdown, which a checkpointed RDD cannot offer.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
