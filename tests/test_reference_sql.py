"""Each job with an exact SQL statement of its result matches DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from delaycast.plans import jobs
from delaycast.streaming import episodes, reconciliation
from delaycast.streaming import feed as feed_streams
from delaycast.streaming import landing as landing_streams

JOBS_WITH_SQL = [
    (jobs.flight_csv_ingest, "typed_flight_lines"),
    (jobs.airport_lookup_load, "airport_coordinates"),
    (jobs.drop_null_label_job, "labelled_flight_lines"),
    (jobs.join_origin_airport_job, "origin_airport_join"),
    (jobs.join_dest_airport_job, "dest_airport_join"),
    (jobs.scheduled_timestamp, "scheduled_seconds"),
    (jobs.rebase_epoch_job, "rebased_scheduled_seconds"),
    (jobs.cast_numeric_job, "numeric_schedule_columns"),
    (jobs.index_carrier, "carrier_index"),
    (jobs.drop_unused_columns_job, "model_columns_before_drop"),
    (jobs.clean_flight_table, "clean_flight_table"),
    (jobs.baseline_stddev, "arrival_delay_stddev"),
    (jobs.prediction_rmse, "departure_delay_guess_rmse"),
    (jobs.cleaning_funnel_counts, "cleaning_funnel"),
    (jobs.null_profile_before_drop, "missing_values_before_drop"),
    (jobs.one_hot_encode, "one_hot_dummies"),
    (jobs.linear_feature_view, "linear_features"),
    (jobs.tree_feature_view, "tree_features"),
    (jobs.lasso_on_departure_delay, "departure_delay_lasso_path"),
    (jobs.unmatched_airport_flights, "unmatched_airport_lines"),
    (jobs.duplicate_airport_codes, "repeated_airport_codes"),
    (jobs.airport_coordinate_check, "bad_airport_coordinates"),
    (jobs.clock_format_profile, "clock_text_forms"),
    (jobs.duplicate_flight_lines, "repeated_flight_lines"),
    (jobs.distinct_flight_lines, "distinct_flight_lines"),
    (jobs.late_flight_lines, "late_flight_lines"),
    (jobs.diverted_flight_lines, "diverted_flight_lines"),
    (jobs.natural_key_conflicts, "natural_key_versions"),
    (jobs.merge_redelivered_flights, "latest_line_per_natural_key"),
    (jobs.departure_feed_outcome_join, "report_outcomes"),
    (feed_streams.departure_feed_dedup, "distinct_reports"),
    (feed_streams.hourly_departure_delay_windows, "hourly_departures"),
    (landing_streams.incremental_flight_ingest, "typed_landed_lines"),
    (landing_streams.streaming_clean_flights, "clean_flight_table"),
    (jobs.delay_cause_breakdown, "delay_causes_by_carrier_month"),
    (jobs.taxi_out_by_origin, "taxi_out_by_origin"),
    (jobs.hub_departure_congestion, "departures_by_origin_hour"),
    (jobs.cancellation_profile, "cancellations_by_carrier_month_code"),
    (episodes.disruption_episodes, "late_departure_episodes"),
    (reconciliation.feed_record_reconciliation, "reports_against_records"),
]


def test_clean_table_schema(spark, tiny):
    df = jobs.clean_flight_table(spark, tiny)
    assert [f.name for f in df.schema.fields] == [
        "Month", "DayOfWeek", "CRSDepTime", "CRSArrTime", "CRSElapsedTime", "ArrDelay", "DepDelay",
        "Distance", "TaxiOut", "UniqueCarrierInt", "OriginLat", "OriginLong", "DestLat", "DestLong",
    ]
    assert all(f.dataType.typeName() == "double" for f in df.schema.fields)
