"""Where a data folder keeps its tables.

A data folder holds the landed flight lines (``flight_records``), the airport
lookup (``airports``) and the take-off feed (``departure_feed``), one Parquet
table each.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from delaycast.sources.airports import read_airports
from delaycast.sources.feed import read_feed
from delaycast.sources.flights import read_flight_lines

FLIGHTS = "flight_records"
AIRPORTS = "airports"
FEED = "departure_feed"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_flight_lines(spark, table_path(data_dir, FLIGHTS))


def airport_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_airports(spark, table_path(data_dir, AIRPORTS))


def feed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, FEED))
