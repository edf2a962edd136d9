"""Streaming jobs over landing flight files: typed ingest and a current clean table.

Each landed file is picked up once; the query checkpoint records which files
are done, so a restart resumes with the rest.  Typed rows are appended and
never changed afterwards.

The clean table numbers carriers by their line counts over all labelled lines,
which move as files land.  The stream therefore cleans each file once and
stores its clean rows with the carrier's code, beside the file's lines per
carrier.  Reading the table sums those small counts and turns codes into
numbers, which gives the batch clean table over every file landed so far.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaycast.operators.carriers import apply_carrier_index, carrier_counts, ranked_carriers
from delaycast.operators.cleaning import CLEAN_COLUMNS, drop_incomplete_rows, drop_null_label
from delaycast.operators.enrich import join_both_airports
from delaycast.operators.schedule import schedule_features
from delaycast.operators.typing import project_airports, typed_flight_expressions
from delaycast.plans.preparation import ROW_KEY, with_row_key
from delaycast.plans.tables import FLIGHTS, airport_lines, table_path
from delaycast.sources.flights import LANDED_SCHEMA, ONTIME_COLUMNS, ONTIME_TEXT_SCHEMA
from delaycast.sources.feed import FILES_PER_BATCH, read_parquet_stream
from delaycast.storage import materialize
from delaycast.streaming.runner import (
    StreamPaths,
    batch_folder,
    committed_batch_folders,
    folder_batch,
    latest_snapshot,
    read_batches,
    start_append,
    start_batches,
)


def read_landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed flight tables (source file, line and the 29 text fields)."""
    return read_parquet_stream(spark, path, LANDED_SCHEMA, max_files_per_trigger)


def read_csv_landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream delivered headered CSV files as text; a header that differs fails the file."""
    reader = (
        spark.readStream.schema(ONTIME_TEXT_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("columnPruning", False)
        .option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    )
    df = reader.csv(folder)
    return df.select(
        F.col("_metadata.file_path").alias("src_file"), F.lit(None).cast("bigint").alias("src_line"), *ONTIME_COLUMNS
    )


def typed_landed_lines(lines: DataFrame) -> DataFrame:
    """Source file and line beside the nineteen typed columns."""
    return lines.select("src_file", "src_line", *typed_flight_expressions())


# ---------------------------------------------------------------- typed ingest


def run_flight_ingest(
    spark: SparkSession, landing_path: str, paths: StreamPaths, until_caught_up: bool = True, max_files_per_trigger: int | None = None
):
    """Append the typed rows of every newly landed file to the flight table."""
    lines = read_landed_stream(spark, landing_path, max_files_per_trigger)
    return start_append(typed_landed_lines(lines), paths, until_caught_up)


def run_csv_flight_ingest(
    spark: SparkSession, landing_folder: str, paths: StreamPaths, until_caught_up: bool = True, max_files_per_trigger: int | None = None
):
    """Append the typed rows of every newly delivered CSV file to the flight table."""
    lines = read_csv_landing_stream(spark, landing_folder, max_files_per_trigger)
    return start_append(typed_landed_lines(lines), paths, until_caught_up)


def incremental_flight_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight lines appended by a restartable stream over the landed files."""
    paths = StreamPaths.fresh(spark, "flight-ingest")
    run_flight_ingest(spark, table_path(data_dir, FLIGHTS), paths).awaitTermination()
    return spark.read.parquet(paths.output)


# ---------------------------------------------------------------- current clean table

# The rows of the clean table as each micro-batch stores them: joined with the
# airports and complete, but with the carrier's code in place of its number.
CLEAN_ROW_COLUMNS = [c for c in CLEAN_COLUMNS if c != "UniqueCarrierInt"]
CLEAN_ROW_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType(), True) for c in CLEAN_ROW_COLUMNS]
    + [T.StructField("UniqueCarrier", T.StringType(), True), T.StructField(ROW_KEY, T.LongType(), True)]
)
CARRIER_COUNT_SCHEMA = T.StructType(
    [T.StructField("UniqueCarrier", T.StringType(), True), T.StructField("lines", T.LongType(), True)]
)


def clean_rows(labelled: DataFrame, airports: DataFrame) -> DataFrame:
    """Clean rows of typed, labelled lines, before their carriers are numbered."""
    joined = join_both_airports(schedule_features(with_row_key(labelled)), airports)
    complete = drop_incomplete_rows(joined, CLEAN_ROW_COLUMNS).where(F.col("UniqueCarrier").isNotNull())
    return complete.select(*CLEAN_ROW_COLUMNS, "UniqueCarrier", ROW_KEY)


def store_clean_batches(output: str, airports_raw: DataFrame):
    """A handler that stores a micro-batch's clean rows and its labelled lines per carrier."""
    airports = project_airports(airports_raw)

    def write(batch: DataFrame, batch_id: int) -> None:
        labelled = drop_null_label(batch.select(*typed_flight_expressions()))
        for table, rows in (("carriers", carrier_counts(labelled)), ("clean", clean_rows(labelled, airports))):
            rows.write.mode("errorifexists").parquet(batch_folder(os.path.join(output, table), batch_id))

    return write


def run_clean_stream(
    spark: SparkSession,
    landing_path: str,
    airports_raw: DataFrame,
    paths: StreamPaths,
    until_caught_up: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Clean each micro-batch of newly landed lines once and store its rows."""
    lines = read_landed_stream(spark, landing_path, max_files_per_trigger)
    return start_batches(lines, store_clean_batches(paths.output, airports_raw), paths, "append", until_caught_up)


def _stored(spark: SparkSession, output: str, table: str, schema: T.StructType, last: int | None = None) -> DataFrame:
    """Everything stored for ``table``, up to batch ``last`` if given: its newest snapshot and the batches after it."""
    snapshot, upto = latest_snapshot(spark, os.path.join(output, f"{table}-snapshots"))
    rows = read_batches(spark, os.path.join(output, table), schema, after=upto)
    rows = (rows if last is None else rows.where(F.col("batch_id") <= last)).drop("batch_id")
    return rows if snapshot is None else spark.read.schema(schema).parquet(snapshot).unionByName(rows)


def stored_carrier_counts(spark: SparkSession, output: str, last: int | None = None) -> DataFrame:
    """Labelled lines per carrier over every file processed so far, or up to batch ``last``."""
    stored = _stored(spark, output, "carriers", CARRIER_COUNT_SCHEMA, last)
    return stored.groupBy("UniqueCarrier").agg(F.sum("lines").alias("lines"))


def current_clean_table(spark: SparkSession, output: str, keep_key: bool = False) -> DataFrame:
    """The clean table over every file processed so far.

    The small per-batch carrier counts are summed and ranked, and the stored
    rows get their carrier's number; flights are neither counted nor joined
    with the airports again.
    """
    index = materialize(ranked_carriers(stored_carrier_counts(spark, output)), "carrier-index")
    indexed = apply_carrier_index(_stored(spark, output, "clean", CLEAN_ROW_SCHEMA), index)
    return indexed.select(*CLEAN_COLUMNS, *([ROW_KEY] if keep_key else []))


def compact_clean_table(spark: SparkSession, output: str) -> None:
    """Write what is stored so far as snapshots, so that later reads skip the many small batch folders.

    A batch that lands meanwhile is left for the next snapshot.  Nothing is removed;
    older folders are no longer read.
    """
    for table in ("clean", "carriers"):
        # The batches are fixed before any row is read.
        batches = committed_batch_folders(spark, os.path.join(output, table))
        snapshots = os.path.join(output, f"{table}-snapshots")
        last = folder_batch(batches[-1]) if batches else -1
        if last > latest_snapshot(spark, snapshots)[1]:
            rows = _stored(spark, output, "clean", CLEAN_ROW_SCHEMA, last) if table == "clean" else stored_carrier_counts(spark, output, last)
            rows.hint("rebalance").write.mode("errorifexists").parquet(batch_folder(snapshots, last))


def streaming_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean model table kept current by a restartable stream over the landed files."""
    paths = StreamPaths.fresh(spark, "clean-stream")
    run_clean_stream(spark, table_path(data_dir, FLIGHTS), airport_lines(spark, data_dir), paths).awaitTermination()
    return current_clean_table(spark, paths.output)


__all__ = [
    "compact_clean_table",
    "current_clean_table",
    "incremental_flight_ingest",
    "read_csv_landing_stream",
    "read_landed_stream",
    "run_clean_stream",
    "run_csv_flight_ingest",
    "run_flight_ingest",
    "streaming_clean_flights",
    "typed_landed_lines",
]
