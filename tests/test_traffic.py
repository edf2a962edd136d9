"""Rotations, congestion and the route network against plain versions; invented lines where the given tables are too tame."""

from __future__ import annotations

import random

import numpy as np
import pytest

from delaycast.operators import network

TIMED = "TailNum string, Origin string, dep_seconds long, arr_delay double, dep_delay double"
DAY = 86_400


@pytest.fixture(scope="module")
def busy_lines():
    """One aircraft and one hub hold most lines, over 60 days; some lines lack a time, a delay or a code."""
    rng = random.Random(11)
    lines = []
    for _ in range(6000):
        hot = rng.random() < 0.7
        tail = "00000" if hot else rng.choice(["N1", "N2", "NA", None])
        lines.append(
            (
                tail, "HUB" if hot else rng.choice(["AAA", None]), rng.choice([None] + [rng.randrange(0, 60 * DAY, 300)] * 30),
                rng.choice([None, float(rng.randint(-20, 60)), float(rng.randint(10, 90)), 15.0]), rng.choice([None, float(rng.randint(-150, 200)), -2.5]),
            )
        )
    return lines


def test_importance_with_dead_ends_and_without_lines(spark):
    lines = spark.createDataFrame([("A", "B"), ("A", "B"), ("C", "C"), (None, "A")], "Origin string, Dest string")
    got = {r.airport: r.importance for r in network.airport_importance(lines).collect()}
    assert sum(got.values()) == pytest.approx(1) and got["B"] > got["A"] and set(got) == {"A", "B", "C"}
    assert network.airport_importance(lines.limit(0)).collect() == []


def test_connections_of_a_busy_day_are_found_in_shares_without_joining_pairs(spark):
    # Made-up flights of two days between six airports, many of them alike in all but one value.
    rng = random.Random(5)
    columns = "Year Month DayofMonth Origin Dest UniqueCarrier FlightNum CRSDepTime CRSArrTime CRSElapsedTime ArrDelay DepDelay".split()
    lines = []
    for _ in range(400):
        dep, took = rng.randrange(0, 1200, 20), rng.randrange(40, 200, 20)
        clocks = [f"{t // 60}{t % 60:02d}" for t in (dep, (dep + took) % 1440)]
        lines.append(
            ("2007", "3", rng.choice("12"), *rng.sample("ABCDEF", 2), rng.choice(["X", "Y", None]), rng.choice("12"), *clocks,
             rng.choice([f"{took}", f"{took}.1", "NA"]), rng.choice(["-5", "7.5", "NA"]), rng.choice(["0", "12", "NA"]))
        )
    flights = spark.createDataFrame(lines + lines[:50], ", ".join(f"{c} string" for c in columns))

    def last(value):
        return value is None, value

    def number(text):
        return None if text == "NA" else float(text)

    best = {}
    day = {d: int(spark.sql(f"SELECT unix_date(DATE'2007-03-0{d}') * 86400 AS s").first().s) for d in "12"}
    timed = [(*line, *(int(c[:-2] or 0) * 60 + int(c[-2:]) for c in line[7:9])) for line in lines if line[9] != "NA"]
    for a in timed:
        for b in timed:
            wait = b[12] - a[13]
            if a[2] == b[2] and a[4] == b[3] and a[3] != b[4] and a[13] >= a[12] and 45 <= wait <= 240:
                late = None if "NA" in (a[10], b[11]) else round(wait - number(a[10]) + number(b[11]), 6)
                total = round(number(a[9]) + number(b[9]) + wait, 6)
                found = (total, a[4], day[a[2]] + a[12] * 60, last(a[5]), last(a[6]), last(b[5]), last(b[6]), last(late))
                key = a[2], a[3], b[4]
                best[key] = min(best.get(key, found), found)
    assert len(best) > 50
    for day_lines in (60, 100_000):
        got = network.one_stop_connections(flights, day_lines=day_lines)
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
        rows = {(str(r[0].day), r.Origin, r.Dest): (*r[3:6], *map(last, r[6:])) for r in got.collect()}
        assert rows == best
