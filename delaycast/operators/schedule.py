"""Scheduled departure and arrival times as numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.functions.parsing import decimal_or_null
from delaycast.functions.schedule import SECONDS_TO_1987, rebased, scheduled_seconds

DATE_PARTS = ["Year", "Month", "DayOfMonth"]


def add_scheduled_seconds(df: DataFrame, day_col: str = "DayOfMonth") -> DataFrame:
    """Add ``dep_seconds`` and ``arr_seconds``: seconds since 1970 of both scheduled clocks.

    The arrival uses the departure's date, so overnight arrivals come before
    the departure.  An invalid date or clock gives null.
    """
    return df.withColumns(
        {
            "dep_seconds": scheduled_seconds("Year", "Month", day_col, "CRSDepTime"),
            "arr_seconds": scheduled_seconds("Year", "Month", day_col, "CRSArrTime"),
        }
    )


def rebase_epoch(df: DataFrame, origin_seconds: int = SECONDS_TO_1987) -> DataFrame:
    """Add ``dep_since_1987`` and ``arr_since_1987``: scheduled seconds from a fixed origin."""
    return df.withColumns(
        {
            "dep_since_1987": rebased(F.col("dep_seconds"), origin_seconds),
            "arr_since_1987": rebased(F.col("arr_seconds"), origin_seconds),
        }
    )


def cast_numeric(df: DataFrame) -> DataFrame:
    """Give the date parts and the rebased scheduled times the double type the models read.

    A date part keeps its number even when the whole date is invalid.
    """
    return df.withColumns(
        {
            "Year": decimal_or_null("Year"),
            "Month": decimal_or_null("Month"),
            "DayOfMonth": decimal_or_null("DayOfMonth"),
            "CRSDepTime": F.col("dep_since_1987").cast("double"),
            "CRSArrTime": F.col("arr_since_1987").cast("double"),
        }
    )


def schedule_features(df: DataFrame, origin_seconds: int = SECONDS_TO_1987) -> DataFrame:
    """Replace the scheduled clocks by rebased seconds and the date parts by doubles."""
    timed = rebase_epoch(add_scheduled_seconds(df), origin_seconds)
    return cast_numeric(timed).drop("dep_seconds", "arr_seconds", "dep_since_1987", "arr_since_1987")
