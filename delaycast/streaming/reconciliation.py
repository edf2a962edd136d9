"""Do take-off reports carry the values that the flight record shows later?

Reports and flight lines are read as two streams.  Whichever of a report and its line
comes first waits in the join's checkpointed state, for as long as it takes.  The stream
appends what each matching pair agrees on; the result reads those pairs back.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaycast.functions.parsing import calendar_day_from_text, decimal_or_null, integer_or_null
from delaycast.plans.tables import FEED, FLIGHTS, table_path
from delaycast.sources.feed import read_feed_stream
from delaycast.streaming.feed import deduplicated_reports, run_feed_dedup
from delaycast.streaming.landing import read_landed_stream
from delaycast.streaming.runner import StreamPaths, start_append

# Columns of a report and the recorded fields they stand against.
COMPARED = {
    "dest": "Dest", "day_of_week": "DayOfWeek", "crs_arr_time": "CRSArrTime", "crs_elapsed_time": "CRSElapsedTime",
    "dep_delay": "DepDelay", "taxi_out": "TaxiOut", "distance": "Distance",
}

def _agreeing(report: str, recorded: str) -> Column:
    """Whether the two values are equal; missing ones equal only each other."""
    return F.col(report).eqNullSafe(F.col(recorded)).alias(report)


def agreements(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """``event_id`` and a flag per compared column for each pair of a report and a matching line.

    They match on date, carrier, flight number, origin and scheduled departure.
    """
    recorded = lines.select(
        calendar_day_from_text("Year", "Month", "DayofMonth").alias("_date"), F.col("UniqueCarrier").alias("_carrier"),
        F.col("FlightNum").alias("_flight"), F.col("Origin").alias("_origin"), integer_or_null("CRSDepTime", "int").alias("_dep"),
        *(F.col(c).alias(f"_{name}") if name == "dest" else decimal_or_null(c).alias(f"_{name}") for name, c in COMPARED.items()),
    )
    same_flight = (
        (F.col("flight_date") == F.col("_date")) & (F.col("carrier") == F.col("_carrier")) & (F.col("flight_num") == F.col("_flight"))
        & (F.col("origin") == F.col("_origin")) & (F.col("crs_dep_time") == F.col("_dep"))
    )
    numbers = reports.withColumns({name: F.col(name).cast("double") for name in COMPARED if name != "dest"})
    return numbers.join(recorded, same_flight).select("event_id", *(_agreeing(name, f"_{name}") for name in COMPARED))


def start_reconciliation(spark: SparkSession, feed_path: str, flights_path: str, paths: StreamPaths, until_caught_up: bool = True) -> list[StreamingQuery]:
    """Start the two queries: the distinct reports, and the pairs of reports and lines."""

    def part(name: str) -> StreamPaths:
        return StreamPaths(os.path.join(paths.output, name), os.path.join(paths.checkpoint, name))

    pairs = agreements(deduplicated_reports(read_feed_stream(spark, feed_path)), read_landed_stream(spark, flights_path))
    return [run_feed_dedup(spark, feed_path, part("reports"), until_caught_up), start_append(pairs, part("pairs"), until_caught_up)]


def current_reconciliation(spark: SparkSession, output: str) -> DataFrame:
    """Per report whether a line ``matched`` and the columns whose value no matching line holds (``differing``)."""
    pairs = spark.read.parquet(os.path.join(output, "pairs")).groupBy("event_id").agg(*(F.bool_or(c).alias(c) for c in COMPARED))
    differing = F.array_compact(F.array(*(F.when(~F.col(c), c) for c in COMPARED)))
    found = pairs.select("event_id", differing.alias("differing"), F.lit(True).alias("matched"))
    reports = spark.read.parquet(os.path.join(output, "reports")).select("event_id")
    return reports.join(found, "event_id", "left").select("event_id", F.coalesce("matched", F.lit(False)).alias("matched"), "differing")


def feed_record_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take-off reports against the flight record, both read as they land."""
    paths = StreamPaths.fresh(spark, "reconciliation")
    for query in start_reconciliation(spark, table_path(data_dir, FEED), table_path(data_dir, FLIGHTS), paths):
        query.awaitTermination()
    return current_reconciliation(spark, paths.output)
