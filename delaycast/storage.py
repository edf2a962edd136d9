"""Shared storage for job outputs, stream checkpoints and saved models.

Jobs that write tables, keep stream progress or save a fitted model put them
under the shared folder the session names in ``spark.checkpoint.dir``, so that
every executor, and a restarted job, sees the same files.  A machine-local
folder is only used when the session runs in local mode and names no folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's job files."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        root = os.path.dirname(current) if current else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="delaycast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop path and file system of ``path``, for any scheme the session can read."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a single file (on local disk or shared storage)."""
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder, never used before, for one run of a job."""
    return os.path.join(shared_root(spark), "delaycast", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Later actions scan the written columns instead of rerunning the plan, and
    a lost executor costs a re-read of shared files, not a recomputation from
    the raw input.  The plan runs exactly once (a lineage checkpoint of an
    uncached plan would run it twice).
    """
    spark = df.sparkSession
    path = new_job_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame, scan: DataFrame | None = None, min_partitions: int | None = None) -> DataFrame:
    """Give ``df`` at least one partition per core before repeated work on it.

    A narrow input (a file of one row group, say) would otherwise run every
    later pass in a handful of tasks.  The width is read from ``scan``, the
    plain file scan that ``df`` keeps the partitioning of (through narrow
    steps and broadcast joins), because asking an adaptive plan with
    exchanges for its partitions would run those exchanges.  An input that
    already has enough partitions is never shuffled for this.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    width = (scan if scan is not None else df).rdd.getNumPartitions()
    return df.repartition(target) if width < target else df


# Rows that one task sorts or joins.
TASK_ROWS = 1_000_000


def partitions_for(df: DataFrame, task_rows: int = TASK_ROWS) -> int:
    """Partitions to shuffle ``df``, a written table, into, so that a task's share does not grow with the table."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + df.count() // task_rows)


# Largest dimension, in rows, that is sent whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def small_side(dim: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a dimension for broadcast when its row count is checked to be small.

    The count runs on the dimension only.  A larger dimension is returned
    unmarked, so the join falls back to a shuffle join and adaptive execution
    splits skewed keys.
    """
    return F.broadcast(dim) if dim.limit(row_limit + 1).count() <= row_limit else dim
