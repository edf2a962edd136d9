"""From delivered flight lines and the airport file to the clean model table.

The steps run in this order: type the nineteen usable columns, drop lines
without a label, turn the scheduled clocks into rebased seconds and the date
parts into doubles, number the carriers over the labelled lines, join the
origin and destination coordinates, keep the fourteen model columns and
finally drop rows with any missing value.  Columns are dropped before rows, so
an empty cancellation code never removes a flight.

Each stage is a lazy DataFrame; Catalyst collapses the projections into the
scan, pushes the label filter down and broadcasts the checked airport lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.operators.carriers import apply_carrier_index, carrier_index
from delaycast.operators.cleaning import LABEL, drop_incomplete_rows, drop_null_label, drop_unused_columns
from delaycast.operators.enrich import join_both_airports
from delaycast.operators.schedule import schedule_features
from delaycast.operators.typing import project_airports, type_flight_lines
from delaycast.storage import materialize

# Hidden row key: a hash of the flight behind the row (date, carrier, flight
# number, origin, scheduled departure, as delivered).  It drives the
# repeatable train/test split and folds, and is never a feature.
ROW_KEY = "flight_key"

# The typed names of the natural-key texts.
TYPED_KEY_COLUMNS = ["Year", "Month", "DayOfMonth", "UniqueCarrier", "FlightNum", "Origin", "CRSDepTime"]


def with_row_key(typed: DataFrame) -> DataFrame:
    """Add the hidden flight key computed from the delivered natural-key texts."""
    return typed.withColumn(ROW_KEY, F.xxhash64(*[F.col(c) for c in TYPED_KEY_COLUMNS]))


@dataclass
class FlightPreparation:
    """Every stage of the preparation, as lazy DataFrames sharing one lineage."""

    typed: DataFrame
    labelled: DataFrame
    carriers: DataFrame | None
    airports: DataFrame
    joined: DataFrame
    before_drop: DataFrame
    clean: DataFrame
    raw_flights: DataFrame
    raw_airports: DataFrame

    def clean_columns(self) -> DataFrame:
        """The clean table without its hidden row key."""
        return self.clean.drop(ROW_KEY)


def prepare_flights(
    raw_flights: DataFrame,
    raw_airports: DataFrame,
    label: str = LABEL,
    carriers: DataFrame | None = None,
    numbered: bool = True,
) -> FlightPreparation:
    """Build every stage from raw flight lines and the raw airport lookup.

    ``carriers`` is a carrier index already computed (and written) from the
    same lines; without it the index is computed and written first.  That takes
    a pass over the flights, which jobs save that only ask whether a carrier is
    missing: unless ``numbered``, every carrier has the number zero.
    """
    typed = type_flight_lines(raw_flights)
    labelled = drop_null_label(typed, label)
    if carriers is None and numbered:
        carriers = materialize(carrier_index(labelled), "carrier-index")
    airports = project_airports(raw_airports)
    timed = schedule_features(with_row_key(labelled))
    if carriers is None:
        indexed = timed.withColumn("UniqueCarrierInt", F.when(F.col("UniqueCarrier").isNotNull(), 0.0))
    else:
        indexed = apply_carrier_index(timed, carriers)
    joined = join_both_airports(indexed, airports)
    before_drop = drop_unused_columns(joined, keep=[ROW_KEY])
    clean = drop_incomplete_rows(before_drop)
    return FlightPreparation(typed, labelled, carriers, airports, joined, before_drop, clean, raw_flights, raw_airports)
