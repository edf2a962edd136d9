"""Data-quality checks and the natural-key merge on hand-built rows."""

from __future__ import annotations

import os
import random
from delaycast.plans.jobs import month_folders, upsert_flight_table
from delaycast.sources.flights import LANDED_COLUMNS, LANDED_SCHEMA


def line(src_file="f1.csv", src_line=2, **kw):
    # An invented landed line, made up for the test.
    row = dict.fromkeys(LANDED_COLUMNS, None)
    row.update(
        src_file=src_file, src_line=src_line, Year="2008", Month="3", DayofMonth="9", UniqueCarrier="AA",
        FlightNum="10", Origin="AAA", Dest="BBB", CRSDepTime="905", CRSArrTime="1130", ArrDelay="4",
    )
    row.update(kw)
    return tuple(row[c] for c in LANDED_COLUMNS)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def test_merge_rewrites_only_the_months_delivered(spark, scratch):
    table = os.path.join(scratch, "flights")
    first = [line("a.csv", 1, Month="3", ArrDelay="1"), line("a.csv", 2, Month="4"), line("a.csv", 3, Month=None)]
    assert upsert_flight_table(spark, table, lines_df(spark, first)).count() == 3
    before = month_folders(spark, table)
    later = lines_df(spark, [line("b.csv", 1, Month="3", ArrDelay="2"), line("b.csv", 2, Month="3", FlightNum="11")])
    merged = sorted(upsert_flight_table(spark, table, later).collect(), key=repr)
    after = month_folders(spark, table)
    assert len(merged) == 4 and len(before) == 3
    assert [r.ArrDelay for r in merged if r.Month == "3" and r.FlightNum == "10"] == ["2"]
    assert {m for m in after if after[m] != before[m]} == {m for m in before if m.endswith("-03")}
    assert sorted(upsert_flight_table(spark, table, later).collect(), key=repr) == merged
