"""Take-off feed operators: resent copies, outcomes and model features of each report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.functions.parsing import calendar_day_from_text, clock_minutes_from_value, decimal_or_null, integer_or_null
from delaycast.functions.schedule import SECONDS_TO_1987, rebased, seconds_at
from delaycast.sources.feed import FEED_COLUMNS
from delaycast.storage import small_side


def distinct_reports(feed: DataFrame) -> DataFrame:
    """One row per report: resent copies are identical, so exact duplicates collapse.

    Collapsing whole rows is a partial aggregation, so a report resent many
    times costs one record per task.
    """
    return feed.select(*FEED_COLUMNS).distinct()


def recorded_outcomes(feed: DataFrame, flights: DataFrame) -> DataFrame:
    """Each distinct report with its matching labelled flight lines and their arrival delay.

    A line matches on flight date (its Year, Month, DayofMonth as integers),
    carrier, flight number, origin and scheduled departure read as an integer.
    Flight lines are reduced to one row per match key before the join, so the
    join never multiplies reports; ``arr_delay`` is set only when every
    matching line agrees on one value.
    """
    labelled = flights.select(
        calendar_day_from_text("Year", "Month", "DayofMonth").alias("_date"),
        F.col("UniqueCarrier").alias("_carrier"),
        F.col("FlightNum").alias("_flight"),
        F.col("Origin").alias("_origin"),
        integer_or_null("CRSDepTime", "int").alias("_dep"),
        decimal_or_null("ArrDelay").alias("_arr"),
    ).where(F.col("_arr").isNotNull())
    keys = ["_date", "_carrier", "_flight", "_origin", "_dep"]
    outcomes = labelled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_matches"), F.min("_arr").alias("_lo"), F.max("_arr").alias("_hi")
    )
    reports = distinct_reports(feed).select("event_id", "origin", "dep_delay", "flight_date", "carrier", "flight_num", "crs_dep_time")
    cond = (
        (F.col("flight_date") == F.col("_date"))
        & (F.col("carrier") == F.col("_carrier"))
        & (F.col("flight_num") == F.col("_flight"))
        & (F.col("origin") == F.col("_origin"))
        & (F.col("crs_dep_time") == F.col("_dep"))
    )
    joined = reports.join(outcomes, cond, "left")
    return joined.select(
        "event_id",
        "origin",
        "dep_delay",
        F.coalesce(F.col("_matches"), F.lit(0)).cast("bigint").alias("matches"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("arr_delay"),
    )


def report_features(reports: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """The clean-table columns of each report, as the tuned linear model reads them.

    Scheduled clocks follow the flight-line rule (2400 is the next midnight,
    invalid clocks give null) on the scheduled date.  Unknown carriers and
    airports drop the report; a code listed twice gives one row per match.
    Reports with any missing feature are dropped.
    """
    dep_min = clock_minutes_from_value(F.col("crs_dep_time"))
    arr_min = clock_minutes_from_value(F.col("crs_arr_time"))
    base = reports.select(
        "event_id",
        "carrier",
        "origin",
        "dest",
        F.month("flight_date").cast("double").alias("Month"),
        F.col("day_of_week").cast("double").alias("DayOfWeek"),
        rebased(seconds_at(F.col("flight_date"), dep_min), SECONDS_TO_1987).cast("double").alias("CRSDepTime"),
        rebased(seconds_at(F.col("flight_date"), arr_min), SECONDS_TO_1987).cast("double").alias("CRSArrTime"),
        F.col("crs_elapsed_time").cast("double").alias("CRSElapsedTime"),
        F.col("dep_delay").cast("double").alias("DepDelay"),
        F.col("distance").cast("double").alias("Distance"),
        F.col("taxi_out").cast("double").alias("TaxiOut"),
    )
    carrier_dim = small_side(carriers.select(F.col("UniqueCarrier").alias("_carrier"), "UniqueCarrierInt"))
    airport_dim = small_side(airports.select(F.col("iata").alias("_iata"), "lat", "long"))
    origin = airport_dim.select(F.col("_iata").alias("_o"), F.col("lat").alias("OriginLat"), F.col("long").alias("OriginLong"))
    dest = airport_dim.select(F.col("_iata").alias("_d"), F.col("lat").alias("DestLat"), F.col("long").alias("DestLong"))
    joined = (
        base.join(carrier_dim, F.col("carrier") == F.col("_carrier"), "inner")
        .join(origin, F.col("origin") == F.col("_o"), "inner")
        .join(dest, F.col("dest") == F.col("_d"), "inner")
    )
    features = [
        "Month", "DayOfWeek", "CRSDepTime", "CRSArrTime", "CRSElapsedTime", "DepDelay", "Distance",
        "TaxiOut", "UniqueCarrierInt", "OriginLat", "OriginLong", "DestLat", "DestLong",
    ]
    return joined.select("event_id", *features).na.drop(how="any", subset=features)
