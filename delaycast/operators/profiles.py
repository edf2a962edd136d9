"""Descriptive profiles of delays: what causes late arrivals and where taxiing is slow.

Both are single grouped aggregations with partial combining per task, so the
largest carrier or the hub airport never gathers its lines in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.functions.parsing import clock_minutes, decimal_or_null, integer_or_null

# Delay-cause fields of the on-time layout and their output names.
DELAY_CAUSES = [
    ("CarrierDelay", "carrier_minutes"),
    ("WeatherDelay", "weather_minutes"),
    ("NASDelay", "nas_minutes"),
    ("SecurityDelay", "security_minutes"),
    ("LateAircraftDelay", "late_aircraft_minutes"),
]

# Arrival delay, in minutes, from which a flight counts as late and its
# delay is broken down by cause.
LATE_MINUTES = 15.0


def delay_cause_breakdown(flights: DataFrame, late_minutes: float = LATE_MINUTES) -> DataFrame:
    """Per carrier and flight month: late lines and the minutes of delay by cause.

    A line is late when its arrival delay is a number of at least
    ``late_minutes``; cause minutes are summed over late lines where given.
    Lines without an integer year or month, or without a carrier, are left out.
    """
    late = flights.select(
        "UniqueCarrier",
        integer_or_null("Year", "int").alias("year"),
        integer_or_null("Month", "int").alias("month"),
        decimal_or_null("ArrDelay").alias("_arr"),
        *[decimal_or_null(src).alias(out) for src, out in DELAY_CAUSES],
    ).where(
        F.col("UniqueCarrier").isNotNull()
        & F.col("year").isNotNull()
        & F.col("month").isNotNull()
        & (F.col("_arr") >= F.lit(late_minutes))
    )
    return late.groupBy("UniqueCarrier", "year", "month").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.sum("_arr").alias("arrival_delay_minutes"),
        *[F.coalesce(F.sum(out), F.lit(0.0)).alias(out) for _, out in DELAY_CAUSES],
    )


def taxi_out_by_origin(flights: DataFrame) -> DataFrame:
    """Per origin airport: lines with a taxi-out time, its mean and its largest value."""
    timed = flights.select("Origin", decimal_or_null("TaxiOut").alias("_taxi")).where(
        F.col("Origin").isNotNull() & F.col("_taxi").isNotNull() & ~F.isnan("_taxi")
    )
    return timed.groupBy("Origin").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("_taxi").alias("avg_taxi_out"),
        F.max("_taxi").alias("max_taxi_out"),
    )


def route_delay_profile(clean: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Per carrier, origin and destination: flights, mean, median and 90th-percentile arrival delay.

    Quantiles come from per-task sketches merged per route (within
    ``rank_error`` of the true rank), so the busiest route is summarised
    without gathering its flights in one place.
    """
    accuracy = max(1, int(round(1.0 / rank_error)))
    q = F.percentile_approx("ArrDelay", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (
        clean.groupBy("UniqueCarrier", "Origin", "Dest")
        .agg(F.count(F.lit(1)).alias("flights"), F.avg("ArrDelay").alias("mean_arr_delay"), q.alias("_q"))
        .select(
            "UniqueCarrier", "Origin", "Dest", "flights", "mean_arr_delay",
            F.col("_q")[0].alias("median_arr_delay"), F.col("_q")[1].alias("p90_arr_delay"),
        )
    )


def departure_congestion(flights: DataFrame) -> DataFrame:
    """Per origin and scheduled departure hour: lines, mean taxi-out and mean departure delay.

    The hour is the scheduled clock's hour of day (a 2400 departure is hour 0
    of the next day); lines without a valid clock or origin are left out.
    Means skip lines whose value is not a number.
    """
    minutes = clock_minutes("CRSDepTime")
    hourly = flights.select(
        "Origin",
        (F.pmod(F.floor(minutes / 60), F.lit(24))).cast("int").alias("dep_hour"),
        decimal_or_null("TaxiOut").alias("_taxi"),
        decimal_or_null("DepDelay").alias("_dep"),
    ).where(F.col("Origin").isNotNull() & F.col("dep_hour").isNotNull())
    return hourly.groupBy("Origin", "dep_hour").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("_taxi").alias("avg_taxi_out"),
        F.avg("_dep").alias("avg_dep_delay"),
    )


def cancellation_profile(flights: DataFrame) -> DataFrame:
    """Cancelled lines per carrier, flight month and cancellation code.

    A line is cancelled when its flag is '1'; its code is kept as delivered
    (null when missing).  Lines without a carrier or an integer year and month
    are left out.
    """
    cancelled = flights.select(
        "UniqueCarrier",
        integer_or_null("Year", "int").alias("year"),
        integer_or_null("Month", "int").alias("month"),
        F.col("CancellationCode").alias("cancellation_code"),
    ).where(
        (F.col("Cancelled") == "1")
        & F.col("UniqueCarrier").isNotNull()
        & F.col("year").isNotNull()
        & F.col("month").isNotNull()
    )
    return cancelled.groupBy("UniqueCarrier", "year", "month", "cancellation_code").agg(
        F.count(F.lit(1)).alias("cancelled")
    )
