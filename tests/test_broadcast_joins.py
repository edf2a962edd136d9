"""Small aggregates of the flights are sent to the tasks; the flights themselves stay where they are."""

from __future__ import annotations

import pytest

from delaycast.operators.models import one_feature_lasso_path
from delaycast.plans import jobs
from delaycast.streaming.feed import error_per_report


@pytest.fixture()
def low_threshold(spark):
    """A broadcast threshold under the tables' size, as it is for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def clean_rows(spark, data_dir):
    return jobs.prepared_flights(spark, data_dir).clean


@pytest.mark.parametrize("job", [clean_rows, jobs.tree_feature_view, jobs.late_flight_lines])
def test_flights_are_not_shuffled_by_carrier_or_file(spark, tiny, low_threshold, job):
    plan = job(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan


def test_a_constant_feature_has_slope_zero(spark):
    rows = spark.createDataFrame([(3.0, 1.0), (3.0, 5.0)], "x double, y double")
    fitted = one_feature_lasso_path(rows, "x", "y").collect()
    assert {(r.slope, r.intercept) for r in fitted} == {(0.0, 3.0)}


def test_a_report_with_two_predictions_counts_once(spark):
    rows = spark.createDataFrame([(1, 4.0, 1.0), (1, 6.0, 1.0), (2, 0.0, 1.0)], "event_id long, prediction double, arr_delay double")
    errors = {r.event_id: (r.error, r.squared_error) for r in error_per_report(rows).collect()}
    assert errors == {1: (4.0, 17.0), 2: (-1.0, 1.0)}
