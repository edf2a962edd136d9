"""Carrier codes numbered as a category, most frequent first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaycast.storage import small_side


def carrier_counts(labelled: DataFrame, carrier_col: str = "UniqueCarrier") -> DataFrame:
    """Lines per carrier; lines without a carrier are not counted."""
    return labelled.where(F.col(carrier_col).isNotNull()).groupBy(carrier_col).agg(F.count(F.lit(1)).alias("lines"))


def ranked_carriers(counts: DataFrame, carrier_col: str = "UniqueCarrier") -> DataFrame:
    """Number the carriers of a table of line counts 0..C-1, most lines first, ties by code."""
    order = Window.orderBy(F.col("lines").desc(), F.col(carrier_col).asc())
    return counts.withColumn("UniqueCarrierInt", (F.row_number().over(order) - 1).cast("double"))


def carrier_index(labelled: DataFrame, carrier_col: str = "UniqueCarrier") -> DataFrame:
    """Number the carriers of ``labelled`` 0..C-1 by line count, ties by code.

    Lines are counted with a partial aggregation, so a carrier holding a third
    of all lines costs one small record per task.  The ranking then runs on
    the aggregated table, which holds one row per carrier.
    """
    return ranked_carriers(carrier_counts(labelled, carrier_col), carrier_col)


def apply_carrier_index(df: DataFrame, index: DataFrame, carrier_col: str = "UniqueCarrier") -> DataFrame:
    """Add ``UniqueCarrierInt``; a carrier missing from the index gets null.

    ``index`` must be a written table: its rows are counted here and it is then
    sent to every task, so the flights are never shuffled by carrier.
    """
    dim = small_side(index).select(F.col(carrier_col).alias("_carrier"), "UniqueCarrierInt")
    return df.join(dim, df[carrier_col] == dim["_carrier"], "left").drop("_carrier")
