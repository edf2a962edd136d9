"""Shared-folder writes, the narrow-input spread and the checked broadcast."""

from __future__ import annotations

import os

from delaycast.storage import materialize, new_job_dir, shared_root, small_side, spread


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_job_dirs_are_fresh_and_shared(spark):
    a, b = new_job_dir(spark, "x"), new_job_dir(spark, "x")
    assert a != b and a.startswith(shared_root(spark).rstrip("/").replace("file:", ""))
    assert not os.path.exists(a)


def test_materialize_writes_once_and_reads_back(spark):
    df = spark.range(100).withColumnRenamed("id", "v")
    written = materialize(df, "numbers")
    assert sorted(r.v for r in written.collect()) == list(range(100))
    assert "Scan parquet" in plan(written) or "FileScan parquet" in plan(written)


def test_spread_only_widens_narrow_inputs(spark):
    wide = spark.range(0, 1000, 1, 16)
    assert spread(wide, min_partitions=8) is wide
    narrow = spark.range(0, 1000, 1, 1)
    widened = spread(narrow, min_partitions=8)
    assert widened is not narrow and widened.rdd.getNumPartitions() == 8


def test_small_side_broadcasts_only_under_the_limit(spark):
    facts = spark.range(1000).withColumnRenamed("id", "k")
    dim = spark.range(50).withColumnRenamed("id", "k2")
    small = facts.join(small_side(dim, row_limit=100), facts.k == dim.k2)
    assert "BroadcastHashJoin" in plan(small)
    checked = small_side(dim, row_limit=10)
    assert checked is dim
