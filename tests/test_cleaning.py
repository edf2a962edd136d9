"""Cleaning, carrier index, airport joins and encoders on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from delaycast.operators.carriers import carrier_index
from delaycast.operators.cleaning import CLEAN_COLUMNS, drop_incomplete_rows, drop_null_label
from delaycast.operators.encoding import dummies_as_arrays, fit_one_hot, one_hot
from delaycast.operators.enrich import join_both_airports, join_origin_airport
from delaycast.operators.typing import project_airports, type_flight_lines
from delaycast.sources.flights import ONTIME_COLUMNS


def flight_row(**kw):
    # An invented flight line, made up for the test.
    base = dict.fromkeys(ONTIME_COLUMNS, None)
    base.update(
        Year="2008", Month="1", DayofMonth="3", DayOfWeek="4", CRSDepTime="905", CRSArrTime="1130",
        UniqueCarrier="AA", FlightNum="1", TailNum="N1", CRSElapsedTime="145", ArrDelay="-4", DepDelay="7",
        Origin="AAA", Dest="BBB", Distance="810", TaxiOut="8", Cancelled="0",
    )
    base.update(kw)
    return base


def flights_df(spark, rows):
    schema = ", ".join(f"{c} string" for c in ONTIME_COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in ONTIME_COLUMNS) for r in rows], schema)


def airports_df(spark, rows):
    return spark.createDataFrame(rows, "iata string, lat string, long string")


def test_labels_missing_or_nan_are_dropped(spark):
    rows = [flight_row(ArrDelay=v) for v in ["5", "NA", "", None, "NaN", "-3"]]
    typed = type_flight_lines(flights_df(spark, rows))
    assert sorted(r.ArrDelay for r in drop_null_label(typed).collect()) == [-3.0, 5.0]


def test_cancelled_and_null_codes_stay(spark):
    rows = [flight_row(Cancelled="1", CancellationCode=None, TailNum=None)]
    assert drop_null_label(type_flight_lines(flights_df(spark, rows))).count() == 1


def test_carrier_index_orders_by_count_then_code(spark):
    rows = [flight_row(UniqueCarrier=c) for c in ["ZZ", "ZZ", "BB", "AA", None]]
    idx = {r.UniqueCarrier: (r.lines, r.UniqueCarrierInt) for r in carrier_index(type_flight_lines(flights_df(spark, rows))).collect()}
    assert idx == {"ZZ": (2, 0.0), "AA": (1, 1.0), "BB": (1, 2.0)}


def test_airport_join_drops_unknown_and_multiplies_repeated(spark):
    flights = type_flight_lines(
        flights_df(spark, [flight_row(Origin="AAA"), flight_row(Origin="ZZZ"), flight_row(Origin=None), flight_row(Origin="DUP")])
    )
    airports = project_airports(airports_df(spark, [("AAA", "30.5", "-90"), ("DUP", "1", "2"), ("DUP", "1.1", "2.1"), ("BBB", None, "NA")]))
    got = join_origin_airport(flights, airports).select("Origin", "OriginLat", "OriginLong").collect()
    assert sorted((r.Origin, r.OriginLat) for r in got) == [("AAA", 30.5), ("DUP", 1.0), ("DUP", 1.1)]


def test_null_coordinates_join_then_drop(spark):
    flights = type_flight_lines(flights_df(spark, [flight_row(Origin="AAA", Dest="BBB")]))
    airports = project_airports(airports_df(spark, [("AAA", "30.5", "-90"), ("BBB", None, "-80")]))
    joined = join_both_airports(flights, airports)
    assert joined.count() == 1
    assert joined.first().DestLat is None


def test_incomplete_rows_only_dropped_on_model_columns(spark):
    df = spark.createDataFrame(
        [(1.0, None), (float("nan"), "x"), (2.0, "y")], "Month double, other string"
    )
    assert drop_incomplete_rows(df, ["Month"]).count() == 2
    assert drop_incomplete_rows(df, ["Month", "other"]).count() == 1


def test_one_hot_widths_and_largest_value_all_zeros(spark):
    rows = [(7.0, 12.0, 0.0), (1.0, 1.0, 2.0), (3.0, 6.0, 1.0)]
    df = spark.createDataFrame(rows, "DayOfWeek double, Month double, UniqueCarrierInt double")
    encoder = fit_one_hot(df, carriers=4)
    got = {r.DayOfWeek: r for r in dummies_as_arrays(encoder.transform(df)).collect()}
    assert len(got[7.0].dummyDayOfWeek) == 7 and sum(got[7.0].dummyDayOfWeek) == 0
    assert len(got[7.0].dummyMonth) == 12 and sum(got[7.0].dummyMonth) == 0
    assert len(got[1.0].dummyUniqueCarrier) == 3
    assert got[1.0].dummyDayOfWeek[1] == 1.0 and got[1.0].dummyDayOfWeek[0] == 0.0
    assert got[1.0].dummyUniqueCarrier == [0.0, 0.0, 1.0]
    for r in got.values():
        for vec in (r.dummyDayOfWeek, r.dummyMonth, r.dummyUniqueCarrier):
            assert sum(vec) <= 1.0


def test_values_without_a_slot_are_all_zeros(spark):
    columns = "DayOfWeek double, Month double, UniqueCarrierInt double"
    trained = spark.createDataFrame([(7.0, 6.0, 0.0), (4.5, 1.0, 1.0)], columns)
    later = spark.createDataFrame([(4.5, 7.0, 0.0), (2.0, 6.0, 1.0)], columns)
    got = {r.DayOfWeek: r for r in dummies_as_arrays(one_hot(later, fit_one_hot(trained, carriers=2))).collect()}
    assert got[4.5].Month == 7.0 and sum(got[4.5].dummyMonth) == sum(got[4.5].dummyDayOfWeek) == 0
    assert got[2.0].dummyDayOfWeek[2] == 1.0


def test_single_clean_row_gives_null_spread(spark):
    df = spark.createDataFrame([(5.0,)], "ArrDelay double")
    assert df.agg(F.stddev_samp("ArrDelay")).first()[0] is None


def test_clean_columns_are_fourteen():
    assert len(CLEAN_COLUMNS) == 14 and "ArrDelay" in CLEAN_COLUMNS
