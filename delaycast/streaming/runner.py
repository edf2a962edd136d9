"""Starting streaming queries that resume where they stopped.

Every query keeps its progress (files already read, dedup and window state)
in a checkpoint folder.  Started again with the same folder after a stop or a
crash, it continues with the input not yet committed, so no input is lost or
written twice.  ``until_caught_up`` runs a query over everything that has
landed so far and then stops, which is how scheduled incremental runs work.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from delaycast.storage import hadoop_path, new_job_dir


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a state store.

    Deduplication remembers every report id it has seen; the default store
    holds all of it in executor memory, RocksDB keeps it on local disk and
    uploads changes with each checkpoint.  A query must keep the provider it
    was first started with, so the choice is only made when none was set.
    """
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)


@dataclass
class StreamPaths:
    """Output table and checkpoint folder of one streaming job."""

    output: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamPaths":
        base = new_job_dir(spark, name)
        return cls(os.path.join(base, "table"), os.path.join(base, "checkpoint"))


def start_append(
    df: DataFrame, paths: StreamPaths, until_caught_up: bool = True, name: str | None = None
) -> StreamingQuery:
    """Append a stream's rows to a Parquet table; the file sink commits each batch once."""
    keep_state_on_disk(df.sparkSession)
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", paths.checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="30 seconds")
    return writer.start(paths.output)


def start_batches(
    df: DataFrame,
    handler,
    paths: StreamPaths,
    output_mode: str = "append",
    until_caught_up: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Hand each micro-batch to ``handler(batch_df, batch_id)``, which must be idempotent per batch id."""
    keep_state_on_disk(df.sparkSession)
    writer = (
        df.writeStream.foreachBatch(handler).outputMode(output_mode).option("checkpointLocation", paths.checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="30 seconds")
    return writer.start()


def batch_folder(root: str, batch_id: int) -> str:
    """A new folder for one attempt at writing a micro-batch.

    Every attempt writes a folder of its own, never touching earlier ones; a
    batch replayed after a failure reads the same input and writes the same
    rows, and readers take one committed attempt per batch id.
    """
    return os.path.join(root, f"batch={int(batch_id):012d}-{uuid.uuid4().hex[:12]}")


def committed_batch_folders(spark: SparkSession, root: str) -> list[str]:
    """One committed attempt folder per batch id under ``root`` (the first by name)."""
    jvm = spark.sparkContext._jvm
    path, fs = hadoop_path(spark, root)
    if not fs.exists(path):
        return []
    chosen: dict[int, str] = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("batch=")):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        batch = folder_batch(name)
        full = status.getPath().toString()
        if batch not in chosen or full < chosen[batch]:
            chosen[batch] = full
    return [chosen[b] for b in sorted(chosen)]


def folder_batch(folder: str) -> int:
    """The batch id in the name of a micro-batch folder."""
    return int(os.path.basename(folder)[len("batch="):].split("-", 1)[0])


def latest_snapshot(spark: SparkSession, root: str) -> tuple[str | None, int]:
    """The newest committed snapshot under ``root`` and the last batch id it covers (-1 when none)."""
    folders = committed_batch_folders(spark, root)
    return (folders[-1], folder_batch(folders[-1])) if folders else (None, -1)


def read_batches(spark: SparkSession, root: str, schema: T.StructType, after: int = -1) -> DataFrame:
    """The committed micro-batch outputs under ``root`` later than batch ``after``, with their ``batch_id``."""
    folders = [f for f in committed_batch_folders(spark, root) if folder_batch(f) > after]
    if not folders:
        return spark.createDataFrame([], T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())]))
    df = spark.read.schema(schema).parquet(*folders)
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"batch=([0-9]+)-", 1).cast("bigint")
    return df.withColumn("batch_id", batch)
