"""Physical plans: pruned scans, pushed filters, broadcast joins, no Python evaluation."""

from __future__ import annotations

from delaycast.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_table_plan(spark, tiny):
    df = jobs.prepared_flights(spark, tiny).clean_columns()
    text = plan_text(df)
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    flights_scan = [line for line in formatted.splitlines() if line.startswith("ReadSchema") and "ArrDelay" in line]
    assert flights_scan
    for line in flights_scan:
        fields = {f.split(":")[0] for f in line.split("struct<", 1)[1].rstrip(">").split(",")}
        assert not fields & {"TailNum", "ArrTime", "DepTime", "AirTime", "TaxiIn", "src_file"}
    assert "PushedFilters: [IsNotNull(Origin), IsNotNull(Dest)]" in formatted


def test_quality_checks_aggregate_partially(spark, tiny):
    for job in (jobs.duplicate_flight_lines, jobs.natural_key_conflicts):
        text = plan_text(job(spark, tiny))
        assert "partial_" in text or "HashAggregate" in text
        assert "BatchEvalPython" not in text


def test_jobs_without_carrier_numbers_read_the_flights_once(spark, tiny):
    for job in (jobs.baseline_stddev, jobs.prediction_rmse, jobs.null_profile_before_drop):
        assert not [file for file in job(spark, tiny).inputFiles() if "carrier-index" in file]
    assert [file for file in jobs.tree_feature_view(spark, tiny).inputFiles() if "carrier-index" in file]
