"""Readers for the take-off feed, in batch and as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from delaycast.storage import is_file

FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("flight_date", T.DateType(), True),
        T.StructField("carrier", T.StringType(), True),
        T.StructField("flight_num", T.StringType(), True),
        T.StructField("tail_num", T.StringType(), True),
        T.StructField("origin", T.StringType(), True),
        T.StructField("dest", T.StringType(), True),
        T.StructField("day_of_week", T.IntegerType(), True),
        T.StructField("crs_dep_time", T.IntegerType(), True),
        T.StructField("crs_arr_time", T.IntegerType(), True),
        T.StructField("crs_elapsed_time", T.IntegerType(), True),
        T.StructField("dep_delay", T.IntegerType(), True),
        T.StructField("taxi_out", T.IntegerType(), True),
        T.StructField("distance", T.IntegerType(), True),
    ]
)

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# Files taken into one micro-batch by default, so a large backlog is worked
# off in bounded batches instead of one batch holding every landed file.
FILES_PER_BATCH = 1000


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read stored take-off reports in batch."""
    return spark.read.parquet(path)


def _folder_and_filter(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream needs a folder; a single file is read as its folder plus a name filter."""
    if is_file(spark, path):
        return os.path.dirname(path.rstrip("/")) or ".", os.path.basename(path.rstrip("/"))
    return path, None


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing folder (or one file) with a fixed schema.

    Each file is picked up once; progress lives in the writing query's
    checkpoint, so a restart continues with the files not yet processed.
    A micro-batch takes at most ``max_files_per_trigger`` files.
    """
    folder, name_filter = _folder_and_filter(spark, path)
    reader = spark.readStream.schema(schema)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    return reader.parquet(folder)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream take-off reports as they land, in arrival order of their files."""
    return read_parquet_stream(spark, path, FEED_SCHEMA, max_files_per_trigger)
