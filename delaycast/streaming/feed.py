"""Streaming jobs over the take-off feed: dedup, hourly windows and live scoring.

Resent reports repeat their ``event_id``.  A copy may come any time after the
first report, so deduplication keeps every seen id in the query's state
store (checkpointed, so it survives restarts) rather than forgetting ids
behind a watermark.  Hourly windows likewise accept reports however late.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from delaycast.operators.encoding import with_known_categories
from delaycast.operators.feed import report_features
from delaycast.plans.tables import FEED, table_path
from delaycast.sources.feed import FEED_COLUMNS, read_feed_stream
from delaycast.streaming.runner import (
    StreamPaths,
    batch_folder,
    latest_snapshot,
    read_batches,
    start_append,
    start_batches,
)


def deduplicated_reports(reports: DataFrame) -> DataFrame:
    """Pass each report on once; later copies with a seen ``event_id`` are dropped."""
    return reports.dropDuplicates(["event_id"])


# ---------------------------------------------------------------- dedup


def run_feed_dedup(spark: SparkSession, feed_path: str, paths: StreamPaths, until_caught_up: bool = True):
    """Stream the feed into a table holding each report once."""
    reports = read_feed_stream(spark, feed_path)
    return start_append(deduplicated_reports(reports).select(*FEED_COLUMNS), paths, until_caught_up)


def departure_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every take-off report of the feed once, written by a restartable stream."""
    paths = StreamPaths.fresh(spark, "feed-dedup")
    run_feed_dedup(spark, table_path(data_dir, FEED), paths).awaitTermination()
    return spark.read.parquet(paths.output)


# ---------------------------------------------------------------- hourly windows

WINDOW_KEY = ["origin", "window_start"]


def hourly_departures(reports: DataFrame) -> DataFrame:
    """Distinct reports per origin and UTC hour of wheels-off: count, mean and largest delay."""
    deduped = deduplicated_reports(reports)
    return (
        deduped.groupBy("origin", F.window("event_time", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("departures"),
            F.avg("dep_delay").alias("avg_dep_delay"),
            F.max("dep_delay").alias("max_dep_delay"),
        )
        .select(
            "origin",
            F.col("w.start").alias("window_start"),
            F.col("departures").cast("bigint"),
            F.col("avg_dep_delay").cast("double"),
            F.col("max_dep_delay").cast("int"),
        )
    )


WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("departures", T.LongType()),
        T.StructField("avg_dep_delay", T.DoubleType()),
        T.StructField("max_dep_delay", T.IntegerType()),
    ]
)


def store_window_changes(output: str):
    """A handler that stores the windows a micro-batch updated."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(batch_folder(os.path.join(output, "changes"), batch_id))

    return write


def run_hourly_windows(spark: SparkSession, feed_path: str, paths: StreamPaths, until_caught_up: bool = True):
    """Keep per-window counts current: each batch writes the windows it updated."""
    reports = read_feed_stream(spark, feed_path)
    return start_batches(
        hourly_departures(reports), store_window_changes(paths.output), paths, "update", until_caught_up
    )


def _latest_per_window(changes: DataFrame) -> DataFrame:
    latest = Window.partitionBy(*WINDOW_KEY).orderBy(F.col("batch_id").desc())
    return (
        changes.withColumn("_r", F.row_number().over(latest))
        .where(F.col("_r") == 1)
        .select("origin", "window_start", "departures", "avg_dep_delay", "max_dep_delay", "batch_id")
    )


def current_hourly_windows(spark: SparkSession, output: str) -> DataFrame:
    """The latest row of every window: the newest snapshot overlaid with later batches.

    Each window's row is taken from the highest batch id that wrote it; a
    snapshot counts as the last batch it covers.
    """
    snapshot, upto = latest_snapshot(spark, os.path.join(output, "snapshots"))
    changes = read_batches(spark, os.path.join(output, "changes"), WINDOW_SCHEMA, after=upto)
    if snapshot is not None:
        base = spark.read.schema(WINDOW_SCHEMA).parquet(snapshot).withColumn("batch_id", F.lit(upto).cast("bigint"))
        changes = base.unionByName(changes)
    return _latest_per_window(changes).drop("batch_id")


def snapshot_hourly_windows(spark: SparkSession, output: str) -> str:
    """Write the current windows as a new snapshot, so later reads skip the older batch folders.

    Nothing is removed: older change and snapshot folders stay as they are
    and are simply no longer read.
    """
    snapshots = os.path.join(output, "snapshots")
    snapshot, upto = latest_snapshot(spark, snapshots)
    changes = read_batches(spark, os.path.join(output, "changes"), WINDOW_SCHEMA, after=upto)
    last = changes.agg(F.max("batch_id")).first()[0]
    if last is None:
        return snapshot
    folder = batch_folder(snapshots, int(last))
    current_hourly_windows(spark, output).write.mode("errorifexists").parquet(folder)
    return latest_snapshot(spark, snapshots)[0]


def hourly_departure_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and delay per origin and hour of take-off, from a restartable stream."""
    paths = StreamPaths.fresh(spark, "hourly-windows")
    run_hourly_windows(spark, table_path(data_dir, FEED), paths).awaitTermination()
    return current_hourly_windows(spark, paths.output)


# ---------------------------------------------------------------- live scoring


def scored_reports(reports: DataFrame, saved) -> DataFrame:
    """``event_id`` and the tuned linear model's predicted arrival delay of each distinct report.

    A month or weekday that the model was not trained on has no slot of its own
    and is scored from the other features.
    """
    features = report_features(deduplicated_reports(reports), saved.carriers, saved.airports)
    features = features.dropna(subset=saved.encoder.getInputCols())
    return saved.pipeline.transform(with_known_categories(features, saved.encoder)).select(
        "event_id", F.col("prediction").cast("double")
    )


def run_feed_scoring(spark: SparkSession, feed_path: str, model_path: str, paths: StreamPaths, until_caught_up: bool = True):
    """Stream predictions of the saved tuned model into an output table."""
    from delaycast.plans.modeling import load_tuned_lasso

    saved = load_tuned_lasso(spark, model_path)
    return start_append(scored_reports(read_feed_stream(spark, feed_path), saved), paths, until_caught_up)


def train_scoring_model(spark: SparkSession, data_dir: str, model_path: str) -> None:
    """Fit the tuned Lasso on the training flights and save it with its lookups."""
    from delaycast.plans.jobs import prepared_flights
    from delaycast.plans.modeling import build_model_table, fit_tuned_lasso, save_tuned_lasso

    table = build_model_table(prepared_flights(spark, data_dir))
    save_tuned_lasso(fit_tuned_lasso(table), table, model_path)


def departure_feed_delay_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted arrival delay of each reported take-off, scored as the feed streams in."""
    paths = StreamPaths.fresh(spark, "feed-scoring")
    model_path = os.path.join(os.path.dirname(paths.output), "model")
    train_scoring_model(spark, data_dir, model_path)
    run_feed_scoring(spark, table_path(data_dir, FEED), model_path, paths).awaitTermination()
    return spark.read.parquet(paths.output)


# ---------------------------------------------------------------- judging live predictions


def error_per_report(predicted: DataFrame, *keep: str) -> DataFrame:
    """Mean error and squared error of each report's predictions.

    A report at an airport that the lookup lists twice has two predictions; it
    still counts once.
    """
    err = F.col("prediction") - F.col("arr_delay")
    return predicted.groupBy("event_id", *keep).agg(F.avg(err).alias("error"), F.avg(err * err).alias("squared_error"))


def prediction_error_by_hour(scored: DataFrame, outcomes: DataFrame, reports: DataFrame) -> DataFrame:
    """RMSE of live predictions per origin and UTC hour, over reports whose arrival delay is known.

    ``scored`` holds (event_id, prediction), ``outcomes`` the recorded arrival
    delay per report and ``reports`` the feed.  Reports are reduced to one row
    per id before joining, and the aggregation is partial per task.
    """
    utc_hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600)
    hours = reports.select("event_id", utc_hour.alias("hour")).dropDuplicates(["event_id"])
    known = outcomes.where(F.col("arr_delay").isNotNull()).select("event_id", "origin", "arr_delay")
    errors = error_per_report(scored.join(known, "event_id"), "origin")
    return (
        errors.join(hours, "event_id")
        .groupBy("origin", "hour")
        .agg(F.count(F.lit(1)).alias("reports"), F.sqrt(F.avg("squared_error")).alias("rmse"))
    )


def saved_predictions(spark: SparkSession, data_dir: str, predictions: str | None) -> DataFrame:
    """The scoring stream's output table at ``predictions``; without one, the feed is scored first."""
    return spark.read.parquet(predictions) if predictions else departure_feed_delay_scoring(spark, data_dir)


def feed_prediction_error_by_hour(spark: SparkSession, data_dir: str, predictions: str | None = None) -> DataFrame:
    """Live-scoring error per origin and hour, once the flights' arrival delays are recorded."""
    from delaycast.operators.feed import recorded_outcomes
    from delaycast.plans.tables import feed_reports, flight_lines

    scored = saved_predictions(spark, data_dir, predictions)
    reports = feed_reports(spark, data_dir)
    return prediction_error_by_hour(scored, recorded_outcomes(reports, flight_lines(spark, data_dir)), reports)


def prediction_drift_by_month(scored: DataFrame, outcomes: DataFrame, reports: DataFrame) -> DataFrame:
    """Mean and RMS error of live predictions per scheduled month, where the outcome is known.

    A mean error that moves away from zero month after month says the tuned
    model no longer fits the flights it scores and should be refitted.
    """
    months = reports.select(
        "event_id", F.year("flight_date").alias("year"), F.month("flight_date").alias("month")
    ).dropDuplicates(["event_id"])
    known = outcomes.where(F.col("arr_delay").isNotNull()).select("event_id", "arr_delay")
    return (
        error_per_report(scored.join(known, "event_id")).join(months, "event_id")
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.avg("error").alias("mean_error"),
            F.sqrt(F.avg("squared_error")).alias("rmse"),
        )
    )


def scoring_drift_by_month(spark: SparkSession, data_dir: str, predictions: str | None = None) -> DataFrame:
    """Live-scoring bias and error per scheduled month of the feed."""
    from delaycast.operators.feed import recorded_outcomes
    from delaycast.plans.tables import feed_reports, flight_lines

    scored = saved_predictions(spark, data_dir, predictions)
    reports = feed_reports(spark, data_dir)
    return prediction_drift_by_month(scored, recorded_outcomes(reports, flight_lines(spark, data_dir)), reports)
