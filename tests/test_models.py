"""Model jobs: optimality of the Lasso fits, tuning laws and the comparison report."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest

from delaycast.operators.encoding import tree_inputs
from delaycast.operators.models import lasso, one_feature_lasso_path
from delaycast.plans import jobs
from delaycast.plans.jobs import prepared_flights
from delaycast.sources.airports import AIRPORT_COLUMNS
from delaycast.sources.flights import ONTIME_COLUMNS


def lasso_objective(X, y, b, w, lam):
    sigma = X.std(axis=0, ddof=1)
    r = y - b - X @ w
    return 0.5 * np.mean(r * r) + lam * np.sum(sigma * np.abs(w))


def coordinate_descent(X, y, lam, sweeps=3000):
    """Plain coordinate descent on standardised columns, as an independent check."""
    n, p = X.shape
    sigma = X.std(axis=0, ddof=1)
    keep = sigma > 0
    Z = np.zeros_like(X)
    Z[:, keep] = (X[:, keep] - X[:, keep].mean(axis=0)) / sigma[keep]
    yc = y - y.mean()
    v = np.zeros(p)
    col_sq = (Z * Z).mean(axis=0)
    r = yc.copy()
    for _ in range(sweeps):
        for j in np.flatnonzero(keep):
            rho = (Z[:, j] @ r) / n + col_sq[j] * v[j]
            new = np.sign(rho) * max(abs(rho) - lam, 0.0) / col_sq[j]
            r -= Z[:, j] * (new - v[j])
            v[j] = new
    w = np.where(keep, v / np.where(keep, sigma, 1), 0.0)
    b = y.mean() - X.mean(axis=0) @ w
    return b, w


def test_one_feature_closed_form_matches_mllib(spark, tiny):
    labelled = jobs.drop_null_label_job(spark, tiny).where("DepDelay IS NOT NULL")
    closed = {r.reg_param: r for r in one_feature_lasso_path(labelled, "DepDelay", "ArrDelay").collect()}
    from pyspark.ml.feature import VectorAssembler

    rows = VectorAssembler(inputCols=["DepDelay"], outputCol="features").transform(labelled)
    for lam in (0.1, 1.0, 10.0):
        m = lasso("ArrDelay", reg_param=lam).fit(rows)
        assert abs(m.coefficients[0] - closed[lam].slope) < 1e-4
        assert abs(m.intercept - closed[lam].intercept) < 1e-3


def test_lasso_regression_reaches_the_minimum(spark, tiny):
    coefs = {r.term: r.coefficient for r in jobs.lasso_regression(spark, tiny).collect()}
    data = jobs.linear_feature_view(spark, tiny).collect()
    X = np.array([r.features for r in data])
    y = np.array([r.ArrDelay for r in data])
    w = np.array([coefs[f"f{i}"] for i in range(X.shape[1])])
    got = lasso_objective(X, y, coefs["intercept"], w, 0.1)
    b_ref, w_ref = coordinate_descent(X, y, 0.1)
    best = min(got, lasso_objective(X, y, b_ref, w_ref, 0.1))
    assert (got - best) / best <= 1e-4


def test_cross_validation_laws(spark, tiny):
    rows = jobs.cross_validate_lasso(spark, tiny).collect()
    assert sorted(r.reg_param for r in rows) == [0.1, 1.0, 10.0]
    assert sum(r.best for r in rows) == 1
    best = [r for r in rows if r.best][0]
    assert best.mean_rmse == min(r.mean_rmse for r in rows)
    assert all(r.mean_rmse > 0 for r in rows)


def test_tree_models_repeat_with_fixed_seed(spark, tiny):
    a = jobs.random_forest_delay_model(spark, tiny).first()
    b = jobs.random_forest_delay_model(spark, tiny).first()
    assert a.rmse == pytest.approx(b.rmse, rel=1e-9)
    assert a.train_rows + a.test_rows == jobs.clean_flight_table(spark, tiny).count()


def test_category_slots(spark, tiny):
    rows = {r.feature: r for r in jobs.index_categorical_features(spark, tiny).collect()}
    assert len(rows) == 13
    assert rows["Month"].categorical and rows["DayOfWeek"].categorical
    assert not rows["UniqueCarrierInt"].categorical
    assert not rows["CRSDepTime"].categorical and rows["CRSDepTime"].value_index is None
    month = rows["Month"].value_index
    assert month[1.0] == 0.0 and sorted(month.values()) == list(map(float, range(len(month))))


def test_linear_features_width(spark, tiny):
    feats = jobs.linear_feature_view(spark, tiny)
    carriers = jobs.index_carrier(spark, tiny).count()
    widths = {len(r.features) for r in feats.select("features").collect()}
    assert widths == {10 + 7 + 12 + carriers - 1}
    tree = {len(r.features) for r in jobs.tree_feature_view(spark, tiny).select("features").collect()}
    assert tree == {13}


def test_error_by_carrier_adds_up_to_overall(spark, tiny):
    per = jobs.model_error_by_carrier(spark, tiny).collect()
    overall = jobs.tuned_lasso_delay_model(spark, tiny).first()
    rows = sum(r.rows for r in per)
    assert rows == overall.test_rows
    pooled = (sum(r.rmse ** 2 * r.rows for r in per) / rows) ** 0.5
    assert pooled == pytest.approx(overall.rmse, rel=1e-9)


def test_category_slots_match_brute_force(spark, tiny):
    rows = jobs.tree_feature_view(spark, tiny).collect()
    X = np.array([r.features for r in rows])
    got = {r.slot: r for r in jobs.index_categorical_features(spark, tiny).collect()}
    for slot in range(X.shape[1]):
        values = sorted(set(X[:, slot]))
        r = got[slot]
        assert r.categorical == (len(values) <= 15)
        if r.categorical:
            ordered = ([0.0] if 0.0 in values else []) + [v for v in values if v != 0.0]
            assert r.categories == len(values)
            assert r.value_index == {v: float(i) for i, v in enumerate(ordered)}
        else:
            assert r.categories is None and r.value_index is None


def test_report_from_one_folder_of_csv_files(spark, tiny, scratch):
    location = os.path.join(scratch, "delivered")
    for name, columns, folder in (
        ("flight_records", ONTIME_COLUMNS, location),
        ("airports", AIRPORT_COLUMNS, os.path.join(location, "airports")),
    ):
        lines = spark.read.parquet(os.path.join(tiny, f"{name}.parquet")).select(*columns)
        lines.write.option("header", True).csv(folder)
    got = {r.model: r for r in jobs.run_model_report(spark, location).collect()}
    want = {r.model: r for r in jobs.arrival_delay_model_report(spark, tiny).collect()}
    assert got.keys() == want.keys() and len(got) == 4
    for model in ("baseline", "linear_regression"):
        assert got[model].value == pytest.approx(want[model].value, rel=1e-6)
        assert got[model].reg_param == want[model].reg_param
    assert all(r.value < got["baseline"].value for m, r in got.items() if m != "baseline")
