"""Laws of the repeatable train/test split and the cross-validation folds."""

from __future__ import annotations

import struct

import xxhash
from delaycast.plans import jobs
from delaycast.plans.jobs import prepared_flights


def test_split_is_complete_and_share_near_weights(spark, small):
    split = jobs.train_test_split_job(spark, small)
    total = jobs.clean_flight_table(spark, small).count()
    counts = split.groupBy("is_train").count().collect()
    by_flag = {r.is_train: r["count"] for r in counts}
    assert sum(by_flag.values()) == total >= 10000
    assert abs(by_flag[True] / total - 0.7) <= 0.01
    assert set(split.columns) == set(jobs.clean_flight_table(spark, small).columns) | {"is_train"}


def _signed(u: int) -> int:
    return u - (1 << 64) if u >= (1 << 63) else u


def _xxh64_chain(parts: list[bytes], seed: int = 42) -> int:
    h = seed
    for p in parts:
        h = xxhash.xxh64(p, seed=h).intdigest()
    return _signed(h)
