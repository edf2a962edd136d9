"""Readers for the airport lookup file (code, name, place and coordinates as text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AIRPORT_COLUMNS = ["iata", "airport", "city", "state", "country", "lat", "long"]

AIRPORT_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in AIRPORT_COLUMNS])


def read_airports_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headered airport CSV file as text, every field kept."""
    return spark.read.schema(AIRPORT_TEXT_SCHEMA).option("header", True).option("enforceSchema", False).csv(path)


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """Read the airport lookup from a landed Parquet table or from the CSV file."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_airports_csv(spark, path)
