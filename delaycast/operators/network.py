"""The route network: best connections with one stop, and how much traffic reaches an airport."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from delaycast.functions.parsing import calendar_day_from_text, decimal_or_null
from delaycast.functions.schedule import scheduled_seconds
from delaycast.storage import materialize, partitions_for

SHORTEST_LAYOVER, LONGEST_LAYOVER = 45, 240
# Flights of a day whose connections one task looks for at once.
DAY_LINES = 250_000
# Pairs of flights that a task compares at once.
_PAIRS = 500_000
# Minutes are compared in millionths, which sums of decimal numbers keep exactly.
_MILLION = 1e6

_CONNECTION = pa.schema(
    [
        ("flight_date", pa.date32()), ("Origin", pa.string()), ("Dest", pa.string()), ("minutes", pa.float64()), ("via", pa.string()),
        ("dep_seconds", pa.int64()), ("first_carrier", pa.string()), ("first_flight", pa.string()), ("second_carrier", pa.string()),
        ("second_flight", pa.string()), ("change_minutes", pa.float64()),
    ]
)


def _ranks(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Ranks of all values of the columns taken together, equal ones alike and null last."""
    ranks = pc.rank(pa.chunked_array([chunk for c in columns for chunk in c.chunks], pa.string()), "ascending", tiebreaker="dense")
    return np.split(ranks.to_numpy().astype(np.int64), np.cumsum([len(c) for c in columns])[:-1])


def _least(group: list[np.ndarray], order: list[np.ndarray]) -> np.ndarray:
    """The position of the first row in ``order`` (NaN last) among those equal in all ``group`` columns."""
    rows = np.lexsort([*order[::-1], *group[::-1]])
    begins = np.arange(len(rows)) == 0
    for values in group:
        begins[1:] |= np.diff(values[rows]) != 0
    return rows[begins]


def _quickest_of_day(first: pa.Table, second: pa.Table, shortest: int, longest: int) -> pa.Table:
    """The best connection between any two airports, of one day's ``first`` and ``second`` flights."""
    if not first.num_rows or not second.num_rows:
        return _CONNECTION.empty_table()
    origin, via, leaves_from, dest = _ranks(first["Origin"], first["Dest"], second["Origin"], second["Dest"])
    (carrier, next_carrier), (flight, next_flight) = (_ranks(first[c], second[c]) for c in ("UniqueCarrier", "FlightNum"))
    dep, arr, leaves = first["dep"].to_numpy(), first["arr"].to_numpy(), second["dep"].to_numpy()
    # The total splits into a part of the first flight and one of the second, and so does the time to change planes.
    minutes = np.rint(first["elapsed"].to_numpy() * _MILLION) - arr / 60 * _MILLION
    next_minutes = np.rint(second["elapsed"].to_numpy() * _MILLION) + leaves / 60 * _MILLION
    change = -np.rint(first["arr_delay"].to_numpy() * _MILLION) - arr / 60 * _MILLION
    next_change = np.rint(second["dep_delay"].to_numpy() * _MILLION) + leaves / 60 * _MILLION
    # Only the best of the flights that arrive, or leave, in the same minute on the same route can be part of a result.
    firsts = _least([via, arr, origin], [minutes, dep, carrier, flight, change])
    seconds = _least([dest, leaves_from, leaves], [next_minutes, next_carrier, next_flight, next_change])
    at = via[firsts] * 2**40 + arr[firsts]
    left = leaves_from[seconds] * 2**40 + leaves[seconds]
    begin, end = np.searchsorted(at, left - longest * 60), np.searchsorted(at, left - shortest * 60, "right")
    # A few destinations at a time share a table of the least minutes from every origin.
    nth, width = np.cumsum(np.diff(dest[seconds], prepend=-1) != 0), origin.max() + 1
    work = np.cumsum(end - begin + np.diff(nth, prepend=0) * width)

    def best(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = [minutes[a] + next_minutes[b], via[a], dep[a], carrier[a], flight[a], next_carrier[b], next_flight[b], change[a] + next_change[b]]
        rows = _least([dest[b], origin[a]], order)
        return a[rows], b[rows]

    found = []
    cuts = np.unique([0, *np.searchsorted(work, np.arange(_PAIRS, work[-1], _PAIRS)), len(seconds)])
    for low, high in zip(cuts[:-1], cuts[1:]):
        number = end[low:high] - begin[low:high]
        b = np.repeat(seconds[low:high], number)
        a = firsts[np.arange(len(b)) + np.repeat(begin[low:high] - np.cumsum(number) + number, number)]
        route = np.repeat((nth[low:high] - nth[low]) * width, number) + origin[a]
        total = minutes[a] + next_minutes[b]
        least = np.full((nth[high - 1] - nth[low] + 1) * width, np.inf)
        np.minimum.at(least, route, total)
        good = (total == least[route]) & (origin[a] != dest[b])
        found.append(best(a[good], b[good]))
    a, b = best(*map(np.concatenate, zip(*found)))
    one, two = first.take(a), second.take(b)
    return pa.table(
        {
            "flight_date": one["flight_date"], "Origin": one["Origin"], "Dest": two["Dest"],
            "minutes": (minutes[a] + next_minutes[b]) / _MILLION, "via": one["Dest"], "dep_seconds": one["dep"],
            "first_carrier": one["UniqueCarrier"], "first_flight": one["FlightNum"],
            "second_carrier": two["UniqueCarrier"], "second_flight": two["FlightNum"],
            "change_minutes": pa.array((change[a] + next_change[b]) / _MILLION, from_pandas=True),
        }
    )


def one_stop_connections(
    flights: DataFrame, shortest: int = SHORTEST_LAYOVER, longest: int = LONGEST_LAYOVER, day_lines: int = DAY_LINES
) -> DataFrame:
    """Per day and pair of airports the connection of fewest scheduled minutes with one stop.

    The layover is between ``shortest`` and ``longest`` minutes.  A day's flights come together in
    one task, which compares pairs and gives only the best, so pairs are never shuffled or
    sorted on disk.  A day of more than ``day_lines`` flights is shared out by where connections begin and end.
    """
    lines = flights.select(
        calendar_day_from_text("Year", "Month", "DayofMonth").alias("flight_date"), "Origin", "Dest", "UniqueCarrier", "FlightNum",
        scheduled_seconds("Year", "Month", "DayofMonth", "CRSDepTime").alias("dep"),
        scheduled_seconds("Year", "Month", "DayofMonth", "CRSArrTime").alias("arr"),
        decimal_or_null("CRSElapsedTime").alias("elapsed"), decimal_or_null("ArrDelay").alias("arr_delay"),
        decimal_or_null("DepDelay").alias("dep_delay"),
    ).dropna(subset=["flight_date", "Origin", "Dest", "dep", "arr", "elapsed"])
    lines = materialize(lines, "timed-flights")
    days = materialize(lines.groupBy("flight_date").agg(F.count("*").alias("lines")), "flights-by-day")
    shares = (1 + F.floor(F.col("lines") / day_lines)).cast("int")
    lines = lines.join(F.broadcast(days.select("flight_date", shares.alias("shares"))), "flight_date")
    every, key = F.explode(F.sequence(F.lit(0), F.col("shares") - 1)), ["flight_date", "begins", "ends"]
    first = lines.where("arr >= dep").select(
        "flight_date", F.pmod(F.hash("Origin"), "shares").alias("begins"), every.alias("ends"),
        "Origin", "Dest", "UniqueCarrier", "FlightNum", "dep", "arr", "elapsed", "arr_delay",
    )
    second = lines.select(
        F.col("flight_date").alias("flight_date"), every.alias("begins"), F.pmod(F.hash("Dest"), "shares").alias("ends"),
        *(F.col(c).alias(c) for c in ("Origin", "Dest", "UniqueCarrier", "FlightNum", "dep", "elapsed", "dep_delay")),
    )

    def quickest(one: pa.Table, two: pa.Table) -> pa.Table:
        return _quickest_of_day(one, two, shortest, longest)

    tasks = partitions_for(lines)
    dealt = (side.repartition(tasks, *key).groupBy(*key) for side in (first, second))
    return next(dealt).cogroup(next(dealt)).applyInArrow(quickest, from_arrow_schema(_CONNECTION))


# Share of an airport's importance that its departures pass on.
PASSED_ON = 0.85
_STEPS_A_ROUND = 5


def airport_importance(lines: DataFrame, passed_on: float = PASSED_ON, tolerance: float = 1e-6) -> DataFrame:
    """Departures, arrivals and importance of every airport that occurs in the ``lines``.

    An airport has a fixed small importance and what others pass on to it, each in
    proportion to its departures there.  Importances add up to 1; what airports without
    departures hold counts for all alike.  Rounds end when none changes by more than ``tolerance`` of its value.
    """
    routes = lines.where("Origin IS NOT NULL AND Dest IS NOT NULL").groupBy("Origin", "Dest").agg(F.count("*").alias("n"))
    routes = materialize(routes, "routes")
    totals = routes.groupBy(F.col("Origin").alias("airport")).agg(F.sum("n").alias("departures")).join(
        routes.groupBy(F.col("Dest").alias("airport")).agg(F.sum("n").alias("arrivals")), "airport", "full"
    )
    totals = materialize(totals.na.fill(0), "airports")
    out = totals.select(F.col("airport").alias("Origin"), "departures")
    shares = materialize(routes.join(out, "Origin").select("Origin", "Dest", (passed_on * F.col("n") / F.col("departures")).alias("share")), "shares")
    scores = totals.select("airport", F.lit(1.0).alias("score"))
    while True:
        later = scores
        for _ in range(_STEPS_A_ROUND):
            given = shares.join(later.select(F.col("airport").alias("Origin"), "score"), "Origin").groupBy(F.col("Dest").alias("airport"))
            given = given.agg(F.sum(F.col("share") * F.col("score")).alias("given"))
            later = totals.select("airport").join(given, "airport", "left").select(
                "airport", (F.coalesce("given", F.lit(0.0)) + (1 - passed_on)).alias("score")
            )
        later = later.join(scores.withColumnRenamed("score", "before"), "airport")
        later = materialize(later.select("airport", "score", (F.abs(F.col("score") - F.col("before")) / F.col("score")).alias("change")), "scores")
        change, total = later.agg(F.max("change"), F.sum("score")).first()
        scores = later.select("airport", "score")
        if (change or 0) <= tolerance:
            return totals.join(scores, "airport").select(
                "airport", "departures", "arrivals", (F.col("score") / F.lit(total)).alias("importance")
            )
