"""Row and column cleaning steps of the flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.functions.parsing import is_missing

LABEL = "ArrDelay"

# The clean model table: fourteen doubles per flight, in this order.
CLEAN_COLUMNS = [
    "Month", "DayOfWeek", "CRSDepTime", "CRSArrTime", "CRSElapsedTime", "ArrDelay", "DepDelay",
    "Distance", "TaxiOut", "UniqueCarrierInt", "OriginLat", "OriginLong", "DestLat", "DestLong",
]


def drop_null_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Remove rows whose label is null or NaN; no other column filters a row."""
    return df.where(~is_missing(label))


def drop_unused_columns(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Reduce enriched flight rows to the fourteen model columns, in order.

    No row is dropped here.  ``keep`` names extra columns (such as a row key)
    to carry along after the model columns.
    """
    return df.select(*CLEAN_COLUMNS, *(keep or []))


def drop_incomplete_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Remove rows with a null or NaN in any of ``columns`` (all model columns by default)."""
    return df.na.drop(how="any", subset=columns or CLEAN_COLUMNS)


def missing_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column, the rows where it is null or NaN, plus rows missing any of them.

    One aggregation pass; the result has a row per column and one
    ``any_column`` row, each with the total row count.
    """
    columns = columns or CLEAN_COLUMNS
    any_missing = F.lit(False)
    aggs = []
    for c in columns:
        aggs.append(F.sum(is_missing(c).cast("bigint")).alias(c))
        any_missing = any_missing | is_missing(c)
    aggs.append(F.sum(any_missing.cast("bigint")).alias("any_column"))
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    names = columns + ["any_column"]
    stacked = ", ".join(f"'{n}', coalesce(`{n}`, 0L)" for n in names)
    return df.agg(*aggs).selectExpr(f"stack({len(names)}, {stacked}) as (column, missing)", "_rows as rows")
