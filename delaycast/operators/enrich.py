"""Airport coordinates joined onto flight rows, for the origin and destination roles.

The airport lookup is a small dimension.  It is broadcast once its row count
is checked, so the flight table is never shuffled for these joins; a lookup
too large to broadcast falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.storage import small_side


def _join_airport_role(
    flights: DataFrame, airports: DataFrame, code_col: str, prefix: str, broadcast_checked: bool
) -> DataFrame:
    dim = airports.select(
        F.col("iata").alias("_iata"), F.col("lat").alias(f"{prefix}Lat"), F.col("long").alias(f"{prefix}Long")
    )
    if not broadcast_checked:
        dim = small_side(dim)
    return flights.join(dim, flights[code_col] == dim["_iata"], "inner").drop("_iata")


def join_origin_airport(flights: DataFrame, airports: DataFrame, broadcast_checked: bool = False) -> DataFrame:
    """Inner join on ``Origin = iata``; adds ``OriginLat`` and ``OriginLong``.

    An unknown or null code drops the flight; a code listed twice gives two rows.
    """
    return _join_airport_role(flights, airports, "Origin", "Origin", broadcast_checked)


def join_dest_airport(flights: DataFrame, airports: DataFrame, broadcast_checked: bool = False) -> DataFrame:
    """Inner join on ``Dest = iata``; adds ``DestLat`` and ``DestLong``."""
    return _join_airport_role(flights, airports, "Dest", "Dest", broadcast_checked)


def join_both_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Origin join, then destination join, with the lookup's size checked once."""
    dim = small_side(airports)
    return join_dest_airport(join_origin_airport(flights, dim, True), dim, True)
