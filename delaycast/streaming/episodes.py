"""Disruption episodes: each airport's spells of late departures, kept current from the take-off feed.

Two late departures belong to one episode when they are close enough in time.  A
report may come at any time and lengthen an episode or join two.  So each
micro-batch reads the stored episodes near its reports, joins them anew and stores the ones
that changed; an episode that is now part of an earlier one is stored as gone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from delaycast.operators.rotations import LATE_MINUTES
from delaycast.plans.tables import FEED, table_path
from delaycast.sources.feed import read_feed_stream
from delaycast.streaming.feed import deduplicated_reports
from delaycast.streaming.runner import StreamPaths, batch_folder, latest_snapshot, read_batches, start_batches

LONGEST_GAP = "7200 seconds"

EPISODE_SCHEMA = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("first_event", T.TimestampType()),
        T.StructField("last_event", T.TimestampType()),
        T.StructField("departures", T.LongType()),
        T.StructField("total_dep_delay", T.LongType()),
        T.StructField("max_dep_delay", T.IntegerType()),
    ]
)
EPISODE_COLUMNS = EPISODE_SCHEMA.names


def _joined(parts: DataFrame, keys: list[str], gap: str) -> DataFrame:
    """Join the parts of each key that follow each other within ``gap``."""
    by_time = Window.partitionBy(*keys).orderBy("first_event")
    latest_before = F.max("last_event").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_event") > latest_before + F.expr(f"INTERVAL {gap}"), F.lit(True)).cast("int")
    numbered = parts.withColumn("begins", begins).withColumn(
        "episode", F.sum("begins").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*keys, "episode").agg(
        F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"), F.sum("departures").alias("departures"),
        F.sum("total_dep_delay").alias("total_dep_delay"), F.max("max_dep_delay").alias("max_dep_delay"),
        F.bool_or("new").alias("new"), F.flatten(F.collect_list("stored")).alias("stored"),
    ).drop("episode")


def joined_episodes(parts: DataFrame, gap: str = LONGEST_GAP) -> DataFrame:
    """Episodes out of single departures and stored episodes.

    They are joined within each day first, which leaves a busy airport few rows a day
    to join across days.
    """
    by_day = _joined(parts.withColumn("day", F.to_date("first_event")), ["origin", "day"], gap)
    return _joined(by_day, ["origin"], gap)


def current_episodes(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """Every episode as the latest micro-batch that changed it left it; with ``before``, as it was then."""
    snapshot, upto = latest_snapshot(spark, os.path.join(output, "snapshots"))
    changes = read_batches(spark, os.path.join(output, "changes"), EPISODE_SCHEMA, after=upto)
    if before is not None:
        changes = changes.where(F.col("batch_id") < before)
    if snapshot is not None:
        changes = changes.unionByName(spark.read.schema(EPISODE_SCHEMA).parquet(snapshot).withColumn("batch_id", F.lit(upto).cast("long")))
    latest = changes.groupBy("origin", "first_event").agg(F.max_by(F.struct(*EPISODE_COLUMNS[2:]), "batch_id").alias("latest"))
    return latest.select("origin", "first_event", "latest.*").where("departures > 0")


def snapshot_episodes(spark: SparkSession, output: str) -> None:
    """Write the current episodes as a snapshot, so that later reads skip the batches before it.

    Run it between runs of the stream.  Nothing is removed.
    """
    snapshots = os.path.join(output, "snapshots")
    changes = read_batches(spark, os.path.join(output, "changes"), EPISODE_SCHEMA, after=latest_snapshot(spark, snapshots)[1])
    last = changes.agg(F.max("batch_id")).first()[0]
    if last is not None:
        current_episodes(spark, output, before=last + 1).write.mode("errorifexists").parquet(batch_folder(snapshots, last))


def store_episode_changes(output: str, gap: str = LONGEST_GAP):
    """A handler that joins a micro-batch's late departures with the stored episodes near them."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        none_stored = F.array().cast("array<timestamp>")
        points = batch.select(
            "origin", F.col("event_time").alias("first_event"), F.col("event_time").alias("last_event"), F.lit(1).cast("long").alias("departures"),
            F.col("dep_delay").cast("long").alias("total_dep_delay"), F.col("dep_delay").alias("max_dep_delay"),
            F.lit(True).alias("new"), none_stored.alias("stored"),
        )
        reach = F.expr(f"INTERVAL {gap}")
        touched = batch.groupBy(F.col("origin").alias("at")).agg((F.min("event_time") - reach).alias("since"), (F.max("event_time") + reach).alias("until"))
        near = (F.col("origin") == F.col("at")) & (F.col("last_event") >= F.col("since")) & (F.col("first_event") <= F.col("until"))
        stored = current_episodes(spark, output, before=batch_id).join(touched, near, "left_semi")
        stored = stored.select("*", F.lit(False).alias("new"), F.array("first_event").alias("stored"))
        changed = joined_episodes(points.unionByName(stored), gap).where("new")
        gone = changed.select("origin", F.col("first_event").alias("begin"), F.explode("stored").alias("first_event")).where("first_event != begin")
        gone = gone.select("origin", "first_event", F.lit(0).cast("long").alias("departures"))
        rows = changed.select(*EPISODE_COLUMNS).unionByName(gone, allowMissingColumns=True)
        rows.write.mode("errorifexists").parquet(batch_folder(os.path.join(output, "changes"), batch_id))

    return write


def run_disruption_episodes(
    spark: SparkSession, feed_path: str, paths: StreamPaths, until_caught_up: bool = True, late_minutes: int = LATE_MINUTES,
    max_files_per_trigger: int | None = None,
):
    """Keep the episodes current as reports land; resent reports count once."""
    late = read_feed_stream(spark, feed_path, max_files_per_trigger).where(F.col("dep_delay") >= late_minutes)
    reports = deduplicated_reports(late.select("event_id", "origin", "event_time", "dep_delay"))
    return start_batches(reports, store_episode_changes(paths.output), paths, "append", until_caught_up)


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each airport's spells of late departures began and ended, and how bad they were."""
    paths = StreamPaths.fresh(spark, "episodes")
    run_disruption_episodes(spark, table_path(data_dir, FEED), paths).awaitTermination()
    return current_episodes(spark, paths.output)
