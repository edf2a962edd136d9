"""Readers for delivered flight lines.

Flight lines arrive as headered monthly CSV files in the public on-time
layout.  They are read column for column as text, with no inference, so a
malformed value can never fail the read; typing happens later, in one
projection.  Lines that have already been landed in a table (Parquet, with the
source file and line number beside the 29 fields) are read as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 29 fields of the public on-time layout, in file order.
ONTIME_COLUMNS = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime", "CRSArrTime",
    "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime", "CRSElapsedTime", "AirTime",
    "ArrDelay", "DepDelay", "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "Cancelled",
    "CancellationCode", "Diverted", "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay",
    "LateAircraftDelay",
]

# Columns that say where a landed line came from.
SOURCE_COLUMNS = ["src_file", "src_line"]

# Every column of a landed flight table, in table order.
LANDED_COLUMNS = SOURCE_COLUMNS + ONTIME_COLUMNS

ONTIME_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ONTIME_COLUMNS])

LANDED_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType(), True), T.StructField("src_line", T.LongType(), True)]
    + list(ONTIME_TEXT_SCHEMA.fields)
)


def read_flight_csv(spark: SparkSession, path: str | list[str], with_source: bool = True) -> DataFrame:
    """Read every headered flight CSV matching ``path`` (a file, folder or glob) as text.

    The header of each file is checked against the fixed layout: a file whose
    column names or order differ makes the read fail instead of silently
    shifting values into the wrong columns.  Columns are not pruned while
    reading, because a pruned column's name would go unchecked.  With ``with_source`` the file path
    is kept as ``src_file``; CSV reading carries no line numbers, so
    ``src_line`` is null for lines read this way.
    """
    df = (
        spark.read.schema(ONTIME_TEXT_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("columnPruning", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    if with_source:
        df = df.select(
            F.col("_metadata.file_path").alias("src_file"),
            F.lit(None).cast("bigint").alias("src_line"),
            *ONTIME_COLUMNS,
        )
    return df


def read_flight_table(spark: SparkSession, path: str) -> DataFrame:
    """Read landed flight lines (source file, line number and the 29 text fields)."""
    return spark.read.parquet(path)


def read_flight_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read flight lines from a landed Parquet table or from delivered CSV files."""
    if path.rstrip("/").endswith(".parquet"):
        return read_flight_table(spark, path)
    return read_flight_csv(spark, path)
