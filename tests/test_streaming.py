"""Streaming jobs give the batch result, also when stopped and restarted mid-way.

Each test lands the given tables in a scratch folder as several files, runs
the stream over the first files, stops it, lands the rest and restarts it on
the same checkpoint.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from delaycast.operators.feed import distinct_reports
from delaycast.plans import jobs
from delaycast.streaming import feed as feed_streams
from delaycast.streaming import landing as landing_streams
from delaycast.streaming.runner import StreamPaths
from oracle import assert_same_rows, reference_sql


def land_in_parts(table_file: str, folder: str, parts: int) -> list[str]:
    """Slice a table, in stored order, into ``parts`` files; return their paths (not yet landed)."""
    table = pq.read_table(table_file)
    step = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    staged = []
    for i in range(parts):
        path = os.path.join(folder, f".staged-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        staged.append(path)
    return staged


def land(staged: list[str]) -> None:
    """Make staged files visible to the stream, as a delivery would."""
    for path in staged:
        os.rename(path, path.replace(".staged-", "part-"))


def paths_in(scratch: str) -> StreamPaths:
    return StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"))


@pytest.fixture()
def feed_landing(odd, scratch):
    folder = os.path.join(scratch, "landing")
    staged = land_in_parts(os.path.join(odd, "departure_feed.parquet"), folder, 4)
    return folder, staged


def test_feed_dedup_survives_restart(spark, odd, scratch, feed_landing):
    folder, staged = feed_landing
    paths = paths_in(scratch)
    land(staged[:2])
    feed_streams.run_feed_dedup(spark, folder, paths).awaitTermination()
    first = spark.read.parquet(paths.output).count()
    land(staged[2:])
    feed_streams.run_feed_dedup(spark, folder, paths).awaitTermination()
    out = spark.read.parquet(paths.output)
    assert first < out.count()
    assert out.groupBy("event_id").count().where("count > 1").count() == 0
    assert_same_rows(out, odd, reference_sql("distinct_reports"))


def test_hourly_windows_survive_restart_and_count_late_reports(spark, odd, scratch, feed_landing):
    folder, staged = feed_landing
    paths = paths_in(scratch)
    land(staged[:1])
    feed_streams.run_hourly_windows(spark, folder, paths).awaitTermination()
    land(staged[1:])
    feed_streams.run_hourly_windows(spark, folder, paths).awaitTermination()
    result = feed_streams.current_hourly_windows(spark, paths.output)
    assert_same_rows(result, odd, reference_sql("hourly_departures"))


def interrupt(root: str) -> None:
    """Leave the one attempt under ``root`` as a task stopped before its commit would."""
    (attempt,) = os.listdir(root)
    os.remove(os.path.join(root, attempt, "_SUCCESS"))


def test_replayed_window_batches_count_once(spark, odd, scratch):
    windows = feed_streams.hourly_departures(spark.read.parquet(os.path.join(odd, "departure_feed.parquet")))
    store = feed_streams.store_window_changes(scratch)
    store(windows, 0)
    interrupt(os.path.join(scratch, "changes"))
    assert feed_streams.current_hourly_windows(spark, scratch).count() == 0
    store(windows, 0)
    store(windows, 0)
    assert_same_rows(feed_streams.current_hourly_windows(spark, scratch), odd, reference_sql("hourly_departures"))


def test_csv_ingest_survives_restart(spark, tiny, scratch):
    from delaycast.operators.typing import type_flight_lines
    from delaycast.sources.flights import ONTIME_COLUMNS

    lines = spark.read.parquet(os.path.join(tiny, "flight_records.parquet")).select(*ONTIME_COLUMNS).collect()
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    staged = []
    for i in range(3):
        path = os.path.join(folder, f".staged-{i}.csv")
        with open(path, "w") as f:
            f.write(",".join(ONTIME_COLUMNS) + "\n")
            for r in lines[i::3]:
                f.write(",".join("" if v is None else v for v in r) + "\n")
        staged.append(path)
    paths = paths_in(scratch)
    land(staged[:1])
    landing_streams.run_csv_flight_ingest(spark, folder, paths).awaitTermination()
    land(staged[1:])
    landing_streams.run_csv_flight_ingest(spark, folder, paths, max_files_per_trigger=1).awaitTermination()
    out = spark.read.parquet(paths.output)
    assert out.select("src_file").distinct().count() == 3
    want = type_flight_lines(spark.createDataFrame([tuple(r) for r in lines], ", ".join(f"{c} string" for c in ONTIME_COLUMNS)))
    got = out.drop("src_file", "src_line")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_hourly_window_snapshot_keeps_the_result(spark, odd, scratch, feed_landing):
    folder, staged = feed_landing
    paths = paths_in(scratch)
    land(staged[:2])
    feed_streams.run_hourly_windows(spark, folder, paths).awaitTermination()
    first = feed_streams.snapshot_hourly_windows(spark, paths.output)
    assert first is not None
    land(staged[2:])
    feed_streams.run_hourly_windows(spark, folder, paths).awaitTermination()
    assert_same_rows(feed_streams.current_hourly_windows(spark, paths.output), odd, reference_sql("hourly_departures"))
    second = feed_streams.snapshot_hourly_windows(spark, paths.output)
    assert second != first
    assert_same_rows(feed_streams.current_hourly_windows(spark, paths.output), odd, reference_sql("hourly_departures"))
    assert feed_streams.snapshot_hourly_windows(spark, paths.output) == second
