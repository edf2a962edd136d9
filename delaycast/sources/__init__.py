"""Readers for flight lines, the airport lookup and the take-off feed."""

from delaycast.sources.airports import AIRPORT_COLUMNS, read_airports, read_airports_csv
from delaycast.sources.feed import FEED_COLUMNS, FEED_SCHEMA, read_feed, read_feed_stream, read_parquet_stream
from delaycast.sources.flights import (
    LANDED_COLUMNS,
    LANDED_SCHEMA,
    ONTIME_COLUMNS,
    read_flight_csv,
    read_flight_lines,
    read_flight_table,
)

__all__ = [
    "AIRPORT_COLUMNS",
    "FEED_COLUMNS",
    "FEED_SCHEMA",
    "LANDED_COLUMNS",
    "LANDED_SCHEMA",
    "ONTIME_COLUMNS",
    "read_airports",
    "read_airports_csv",
    "read_feed",
    "read_feed_stream",
    "read_flight_csv",
    "read_flight_lines",
    "read_flight_table",
    "read_parquet_stream",
]
