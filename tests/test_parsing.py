"""Text parsing and scheduled-time arithmetic on hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from delaycast.functions import (
    SECONDS_TO_1987,
    calendar_day_from_text,
    clock_minutes,
    decimal_or_null,
    flag_or_null,
    integer_or_null,
    rebased,
    scheduled_seconds,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_decimal_text(spark):
    values = ["5", " -12 ", "3.5", ".5", "5.", "1e3", "NA", "", None, "NaN", "Infinity", "5d", "0x1p3", "1.2.3", "--5", "\t5"]
    got = one_col(spark, values, decimal_or_null)
    assert got == [5.0, -12.0, 3.5, 0.5, 5.0, 1000.0, None, None, None, None, None, None, None, None, None, None]


def test_integer_text(spark):
    got = one_col(spark, ["2008", " 3 ", "3.0", "NA", None, "99999999999"], lambda c: integer_or_null(c, "int"))
    assert got == [2008, 3, None, None, None, None]


def test_flag_text(spark):
    assert one_col(spark, ["1", "0", "true", " 1", None, "NA"], flag_or_null) == [True, False, None, None, None, None]


def test_clock_minutes(spark):
    values = ["1955", "905", "130", "30", "5", "0", "2400", "1275", "2401", "NA", None, "905.0", " 905", "00905"]
    got = one_col(spark, values, clock_minutes)
    assert got == [1195, 545, 90, 30, 5, 0, 1440, None, None, None, None, None, None, None]


# Seconds since 1987-01-01 on 2008-01-03 for each clock text.
CLOCK_CASES = [
    ("1955", 662932500),
    ("905", 662893500),
    ("130", 662866200),
    ("30", 662862600),
    ("5", 662861100),
    ("0", 662860800),
    ("2400", 662947200),
    ("1275", None),
    ("NA", None),
]


@pytest.mark.parametrize("clock,expected", CLOCK_CASES)
def test_rebased_clock_on_a_day(spark, clock, expected):
    df = spark.createDataFrame([("2008", "1", "3", clock)], "y string, m string, d string, c string")
    got = df.select(rebased(scheduled_seconds("y", "m", "d", "c"))).first()[0]
    assert got == expected


def test_unrebased_seconds_example(spark):
    df = spark.createDataFrame([("2008", "1", "3", "905")], "y string, m string, d string, c string")
    assert df.select(scheduled_seconds("y", "m", "d", "c")).first()[0] == 1199351100


def test_invalid_dates_give_null(spark):
    rows = [("2008", "2", "30"), ("2008", "2", "29"), ("2007", "2", "29"), ("2008", "13", "1"), ("2008", " 3 ", " 9 "), (None, "1", "1")]
    df = spark.createDataFrame(rows, "y string, m string, d string")
    got = [r[0] for r in df.select(calendar_day_from_text("y", "m", "d")).collect()]
    assert got == [None, dt.date(2008, 2, 29), None, None, dt.date(2008, 3, 9), None]


def test_times_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2008", "3", "9", "230")], "y string, m string, d string, c string")
    expr = rebased(scheduled_seconds("y", "m", "d", "c"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        in_new_york = df.select(expr).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert in_new_york == df.select(expr).first()[0] == 668572200


def test_rebase_origin_constant():
    assert SECONDS_TO_1987 == int(dt.datetime(1987, 1, 1, tzinfo=dt.timezone.utc).timestamp())


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2400), min_size=2, max_size=30))
def test_clock_conversion_is_monotonic(spark, clocks):
    valid = sorted(c for c in clocks if c == 2400 or (c // 100 <= 23 and c % 100 <= 59))
    if len(valid) < 2:
        return
    df = spark.createDataFrame([(str(c),) for c in valid], "c string")
    minutes = [r[0] for r in df.select(clock_minutes("c")).collect()]
    assert minutes == sorted(minutes)
    assert all(m == (c // 100) * 60 + c % 100 for c, m in zip(valid, minutes))


def test_a_clock_with_a_line_break_is_no_clock(spark):
    row = spark.createDataFrame([("905\n",)], "c string").select(clock_minutes("c").alias("m")).first()
    assert row.m is None
