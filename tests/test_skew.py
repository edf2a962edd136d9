"""Results stay whole and exact when one key, file or carrier holds a third of all rows."""

from __future__ import annotations

from delaycast.operators.carriers import carrier_index
from delaycast.operators.sketches import approx_distinct_per_group
from delaycast.operators.typing import type_flight_lines
from delaycast.sources.flights import LANDED_COLUMNS, LANDED_SCHEMA

ROWS = 3000


def skewed_lines(spark):
    """Invented lines, made up for the test: a third share one file, carrier, flight key and row."""
    def row(i):
        hot = i % 3 == 0
        values = dict.fromkeys(LANDED_COLUMNS, None)
        values.update(
            src_file="hot.csv" if hot else f"f{i % 50}.csv",
            src_line=1 if hot else i,
            Year="2008",
            Month="5" if hot else str(1 + i % 12),
            DayofMonth="1" if hot else str(1 + i % 28),
            UniqueCarrier="HH" if hot else f"C{i % 7}",
            FlightNum="1" if hot else str(i),
            Origin="HUB",
            CRSDepTime="600",
            TailNum="N1" if hot else f"N{i % 400}",
            ArrDelay="5",
        )
        return tuple(values[c] for c in LANDED_COLUMNS)

    return spark.createDataFrame([row(i) for i in range(ROWS)], LANDED_SCHEMA).repartition(6)


def test_hot_carrier_ranks_first(spark):
    index = {r.UniqueCarrier: (r.lines, r.UniqueCarrierInt) for r in carrier_index(type_flight_lines(skewed_lines(spark))).collect()}
    assert index["HH"] == (ROWS // 3, 0.0)
    assert sum(n for n, _ in index.values()) == ROWS
