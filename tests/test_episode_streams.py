"""Episodes and reconciliation give the batch result whatever the order of arrival, also across a restart."""

from __future__ import annotations

import os

import pytest

from delaycast.streaming import episodes, reconciliation
from delaycast.streaming.runner import StreamPaths
from oracle import assert_same_rows, reference_sql
from test_streaming import land, land_in_parts, paths_in


@pytest.fixture()
def landed_backwards(odd, scratch):
    """The later files of the feed land first."""
    folder = os.path.join(scratch, "feed")
    staged = land_in_parts(os.path.join(odd, "departure_feed.parquet"), folder, 4)
    return folder, staged[::-1]


def test_episodes_join_when_late_reports_land(spark, odd, scratch, landed_backwards):
    folder, staged = landed_backwards
    paths = paths_in(scratch)
    for i, part in enumerate(staged):
        land([part])
        episodes.run_disruption_episodes(spark, folder, paths).awaitTermination()
        if i == 1:
            episodes.snapshot_episodes(spark, paths.output)
    assert_same_rows(episodes.current_episodes(spark, paths.output), odd, reference_sql("late_departure_episodes"))


def test_one_report_joins_two_episodes(spark, scratch):
    # Invented reports: the middle one lands last.
    paths, folder = paths_in(scratch), os.path.join(scratch, "feed")
    times = ["08:00:00", "12:00:00", "10:00:00"]
    for i, time in enumerate(times):
        report = f"SELECT {i}L AS event_id, timestamp'2008-01-01 {time}' AS event_time, 'AAA' AS origin, {15 + i} AS dep_delay"
        spark.sql(report).write.mode("append").parquet(folder)
        episodes.run_disruption_episodes(spark, folder, paths).awaitTermination()
        assert episodes.current_episodes(spark, paths.output).count() == (1, 2, 1)[i]
    found = episodes.current_episodes(spark, paths.output).first()
    assert (found.first_event.hour, found.last_event.hour, found.departures, found.total_dep_delay, found.max_dep_delay) == (8, 12, 3, 48, 17)


def test_reports_wait_for_their_lines(spark, odd, scratch, landed_backwards):
    feed, reports = landed_backwards
    flights = os.path.join(scratch, "flights")
    lines = land_in_parts(os.path.join(odd, "flight_records.parquet"), flights, 2)
    paths = StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"))
    for part in (reports[:2] + lines[:1], reports[2:], lines[1:]):
        land(part)
        for query in reconciliation.start_reconciliation(spark, feed, flights, paths):
            query.awaitTermination()
    assert_same_rows(reconciliation.current_reconciliation(spark, paths.output), odd, reference_sql("reports_against_records"))
