"""Typing projections: from delivered text to the typed columns the jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.functions.parsing import decimal_or_null, flag_or_null

# The nineteen flight columns the models may use, in order, with their types.
# Text columns keep the delivered text; measures become doubles.
TYPED_FLIGHT_COLUMNS = [
    ("Year", "string"),
    ("Month", "string"),
    ("DayOfMonth", "string"),
    ("DayOfWeek", "double"),
    ("DepTime", "double"),
    ("CRSDepTime", "string"),
    ("CRSArrTime", "string"),
    ("UniqueCarrier", "string"),
    ("FlightNum", "string"),
    ("TailNum", "string"),
    ("CRSElapsedTime", "double"),
    ("ArrDelay", "double"),
    ("DepDelay", "double"),
    ("Origin", "string"),
    ("Dest", "string"),
    ("Distance", "double"),
    ("TaxiOut", "double"),
    ("Cancelled", "boolean"),
    ("CancellationCode", "string"),
]

TYPED_FLIGHT_NAMES = [name for name, _ in TYPED_FLIGHT_COLUMNS]

# The raw fields that identify a flight: date, carrier, number, origin and
# scheduled departure, as delivered.
NATURAL_KEY = ["Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "CRSDepTime"]


def typed_flight_expressions() -> list:
    """Expressions typing the nineteen model columns from the raw text fields.

    Column names resolve without regard to case, so the delivered
    ``DayofMonth`` becomes ``DayOfMonth``.
    """
    exprs = []
    for name, kind in TYPED_FLIGHT_COLUMNS:
        raw = F.col(name)
        if kind == "double":
            value = decimal_or_null(raw)
        elif kind == "boolean":
            value = flag_or_null(raw)
        else:
            value = raw.cast("string")
        exprs.append(value.alias(name))
    return exprs


def type_flight_lines(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keep the nineteen usable flight columns and type them.

    Unparsable numbers become null; no row is ever dropped or failed here.
    ``keep`` names raw columns to carry along before the typed ones.
    """
    keep = keep or []
    return raw.select(*[F.col(c) for c in keep], *typed_flight_expressions())


def project_airports(raw: DataFrame) -> DataFrame:
    """Keep each airport code with its latitude and longitude as doubles."""
    return raw.select(
        F.col("iata").cast("string").alias("iata"),
        decimal_or_null("lat").alias("lat"),
        decimal_or_null("long").alias("long"),
    )
