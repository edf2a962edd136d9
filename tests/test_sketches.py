"""Approximate quantiles and distinct counts stay within their stated error."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from delaycast.plans import jobs


def test_quantiles_within_rank_error(spark, small):
    values = np.array([r[0] for r in jobs.drop_null_label_job(spark, small).select("ArrDelay").collect()])
    n = len(values)
    est = {r.quantile: r.arr_delay for r in jobs.approx_arrival_delay_quantiles(spark, small).collect()}
    assert sorted(est) == [0.5, 0.9, 0.99]
    previous = -np.inf
    for q in (0.5, 0.9, 0.99):
        v = est[q]
        assert v in set(values)
        assert (values <= v).sum() >= (q - 0.01) * n
        assert (values < v).sum() <= (q + 0.01) * n
        assert v >= previous
        previous = v


def test_aircraft_per_carrier_within_five_percent(spark, small):
    lines = spark.read.parquet(f"{small}/flight_records.parquet")
    exact = {
        r.UniqueCarrier: r.n
        for r in lines.where("TailNum IS NOT NULL AND TailNum != 'NA' AND UniqueCarrier IS NOT NULL")
        .groupBy("UniqueCarrier")
        .agg(F.countDistinct("TailNum").alias("n"))
        .collect()
    }
    est = {r.UniqueCarrier: r.aircraft for r in jobs.approx_aircraft_per_carrier(spark, small).collect()}
    assert set(est) == set(exact)
    for carrier, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(est[carrier] - n) <= allowed


def test_route_profile_counts_and_quantiles(spark, tiny):
    from delaycast.operators.cleaning import drop_incomplete_rows

    clean = drop_incomplete_rows(jobs.prepared_flights(spark, tiny).joined)
    rows = clean.select("UniqueCarrier", "Origin", "Dest", "ArrDelay").collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault((r.UniqueCarrier, r.Origin, r.Dest), []).append(r.ArrDelay)
    got = {(r.UniqueCarrier, r.Origin, r.Dest): r for r in jobs.carrier_route_delay_profile(spark, tiny).collect()}
    assert set(got) == set(groups)
    assert sum(r.flights for r in got.values()) == jobs.clean_flight_table(spark, tiny).count()
    for key, values in groups.items():
        r = got[key]
        v = np.array(values)
        assert r.flights == len(v) and abs(r.mean_arr_delay - v.mean()) < 1e-9
        for q, est in ((0.5, r.median_arr_delay), (0.9, r.p90_arr_delay)):
            assert est in set(values)
            assert (v <= est).sum() >= (q - 0.01) * len(v)
            assert (v < est).sum() <= (q + 0.01) * len(v)
