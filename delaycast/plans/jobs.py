"""Runnable jobs over a data folder.

Each job takes a Spark session and the folder holding the flight lines, the
airport lookup and the take-off feed, and returns its result as a lazy
DataFrame (jobs that must persist a table write it first and return the
written table).  The jobs share the operators of :mod:`delaycast.operators`
and the preparation of :mod:`delaycast.plans.preparation`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.operators import encoding, feed, models, profiles, quality, sketches, split
from delaycast.operators.carriers import carrier_index
from delaycast.operators.cleaning import CLEAN_COLUMNS, LABEL, drop_incomplete_rows, drop_null_label, missing_counts
from delaycast.operators.enrich import join_dest_airport, join_origin_airport
from delaycast.operators.schedule import add_scheduled_seconds, cast_numeric, rebase_epoch
from delaycast.operators.scoring import rmse_table, rmse_value
from delaycast.operators.typing import project_airports, type_flight_lines
from delaycast.plans import modeling
from delaycast.plans.modeling import ModelTable
from delaycast.plans.preparation import ROW_KEY, FlightPreparation, prepare_flights
from delaycast.plans.tables import AIRPORTS, FLIGHTS, airport_lines, feed_reports, flight_lines, table_path
from delaycast.sources.airports import read_airports
from delaycast.sources.flights import LANDED_SCHEMA, read_flight_lines
from delaycast.storage import hadoop_path, materialize, new_job_dir, spread
from delaycast.streaming.runner import batch_folder, committed_batch_folders, folder_batch


def prepared_flights(spark: SparkSession, data_dir: str, label: str = LABEL, numbered: bool = True) -> FlightPreparation:
    """Every preparation stage over the tables of ``data_dir``."""
    return prepare_flights(flight_lines(spark, data_dir), airport_lines(spark, data_dir), label, numbered=numbered)


def ingest_flight_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Read delivered flight files (CSV glob or landed table), type them and write the typed table."""
    type_flight_lines(read_flight_lines(spark, source)).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def flight_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight lines: nineteen usable columns, text kept or parsed to numbers."""
    return ingest_flight_files(spark, table_path(data_dir, FLIGHTS), new_job_dir(spark, "typed-flights"))


def airport_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport codes with numeric latitude and longitude, every lookup row kept."""
    return project_airports(airport_lines(spark, data_dir))


def drop_null_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight lines that carry an arrival delay."""
    return drop_null_label(type_flight_lines(flight_lines(spark, data_dir)))


def join_origin_airport_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight lines with the origin airport's coordinates."""
    typed = type_flight_lines(flight_lines(spark, data_dir))
    return join_origin_airport(typed, project_airports(airport_lines(spark, data_dir)))


def join_dest_airport_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight lines with the destination airport's coordinates."""
    typed = type_flight_lines(flight_lines(spark, data_dir))
    return join_dest_airport(typed, project_airports(airport_lines(spark, data_dir)))


_TIME_SOURCE = ["Year", "Month", "DayOfMonth", "CRSDepTime", "CRSArrTime"]


def scheduled_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled departure and arrival as seconds since 1970, beside their source texts."""
    typed = type_flight_lines(flight_lines(spark, data_dir)).select(*_TIME_SOURCE)
    return add_scheduled_seconds(typed)


def rebase_epoch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled times as seconds since 1987-01-01, beside their source texts."""
    timed = rebase_epoch(scheduled_timestamp(spark, data_dir))
    return timed.select(*_TIME_SOURCE, "dep_since_1987", "arr_since_1987")


def cast_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date parts and rebased scheduled times as doubles."""
    timed = rebase_epoch(scheduled_timestamp(spark, data_dir))
    return cast_numeric(timed).select(*_TIME_SOURCE)


def index_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier numbering by labelled line count, most frequent first."""
    labelled = drop_null_label(type_flight_lines(flight_lines(spark, data_dir)))
    return carrier_index(labelled).select("UniqueCarrier", "lines", "UniqueCarrierInt")


def drop_unused_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen model columns of every enriched labelled line, nulls kept."""
    return prepared_flights(spark, data_dir).before_drop.select(*CLEAN_COLUMNS)


def clean_flight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean model table, written: fourteen non-missing doubles per flight and airport match.

    The model jobs take the same rows with their split flag as a ``ModelTable``
    (:func:`model_table_for`), written once for any number of models.
    """
    return materialize(prepared_flights(spark, data_dir).clean_columns(), "clean-flights")


def baseline_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of arrival delay over all clean rows."""
    return prepared_flights(spark, data_dir, numbered=False).clean.agg(F.stddev_samp(LABEL).alias("stddev"))


def prediction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the guess that arrival delay equals departure delay, over the clean rows."""
    clean = prepared_flights(spark, data_dir, numbered=False).clean.withColumn("prediction", F.col("DepDelay"))
    return rmse_table(clean, LABEL, "prediction")


def cleaning_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning stage: raw, labelled, joined, clean."""
    prep = prepared_flights(spark, data_dir, numbered=False)
    label_present = (~(F.col(LABEL).isNull() | F.isnan(LABEL))).cast("bigint")
    first = prep.typed.agg(F.count(F.lit(1)).alias("raw"), F.sum(label_present).alias("labelled"))
    complete = F.lit(True)
    for c in CLEAN_COLUMNS:
        complete = complete & ~(F.col(c).isNull() | F.isnan(c))
    second = prep.before_drop.agg(
        F.count(F.lit(1)).alias("joined"), F.sum(complete.cast("bigint")).alias("clean")
    )
    return first.selectExpr(
        "stack(2, 'raw', raw, 'labelled', coalesce(labelled, 0L)) as (stage, rows)"
    ).unionByName(second.selectExpr("stack(2, 'joined', joined, 'clean', coalesce(clean, 0L)) as (stage, rows)"))


def null_profile_before_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per model column just before the final null drop."""
    return missing_counts(prepared_flights(spark, data_dir, numbered=False).before_drop, CLEAN_COLUMNS)


# ---------------------------------------------------------------- features and models


def _carrier_count(prep) -> int:
    return prep.carriers.count()


def _encoded_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows, written once, with the dummy vectors of an encoder fitted on them."""
    prep = prepared_flights(spark, data_dir)
    clean = materialize(spread(prep.clean_columns(), prep.typed), "clean-flights")
    return encoding.one_hot(clean, encoding.fit_one_hot(clean, _carrier_count(prep)))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummy lists of weekday, month and carrier index for every clean row."""
    return encoding.dummies_as_arrays(_encoded_flights(spark, data_dir))


def linear_feature_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and flat linear feature list of every clean row."""
    return encoding.features_as_array(encoding.linear_assembler().transform(_encoded_flights(spark, data_dir)), LABEL)


def tree_feature_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and the thirteen tree features of every clean row."""
    clean = prepared_flights(spark, data_dir).clean_columns()
    return encoding.features_as_array(encoding.tree_assembler().transform(clean), LABEL)


def index_categorical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tree feature slots are categories, and how their values are numbered."""
    prep = prepared_flights(spark, data_dir)
    assembled = encoding.tree_assembler().transform(spread(prep.clean_columns(), prep.typed))
    return encoding.category_slots(spark, encoding.fit_category_indexer(assembled), encoding.tree_inputs())


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row with its repeatable training flag."""
    flagged = split.train_test_split(prepared_flights(spark, data_dir).clean, ROW_KEY)
    return flagged.select(*CLEAN_COLUMNS, "is_train")


def lasso_on_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact one-feature Lasso of arrival delay on departure delay for each regularisation value."""
    labelled = drop_null_label(type_flight_lines(flight_lines(spark, data_dir)))
    return models.one_feature_lasso_path(labelled, "DepDelay", LABEL)


def lasso_regression(spark: SparkSession, data_dir: str, reg_param: float = 0.1) -> DataFrame:
    """Lasso coefficients over all clean rows in the linear layout: intercept, then f0, f1, ..."""
    prep = prepared_flights(spark, data_dir)
    clean = materialize(spread(prep.clean_columns(), prep.typed), "clean-flights")
    encoder = encoding.fit_one_hot(clean, _carrier_count(prep))
    rows = encoding.linear_assembler().transform(encoding.one_hot(clean, encoder)).select(LABEL, "features")
    model = models.lasso(LABEL, reg_param=reg_param).fit(rows)
    terms = [("intercept", float(model.intercept))] + [
        (f"f{i}", float(w)) for i, w in enumerate(model.coefficients.toArray())
    ]
    return spark.createDataFrame(terms, "term string, coefficient double")


def model_table_for(spark: SparkSession, data_dir: str, label: str = LABEL) -> ModelTable:
    """The split model table over the tables of ``data_dir``, written once."""
    return modeling.build_model_table(prepared_flights(spark, data_dir, label), label=label)


def cross_validate_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean three-fold validation RMSE of each Lasso regularisation value on the training rows."""
    tuned = modeling.fit_tuned_lasso(model_table_for(spark, data_dir))
    best = min(range(len(tuned.mean_rmse)), key=lambda i: (tuned.mean_rmse[i], tuned.reg_grid[i]))
    rows = [(float(r), m, i == best) for i, (r, m) in enumerate(zip(tuned.reg_grid, tuned.mean_rmse))]
    return spark.createDataFrame(rows, "reg_param double, mean_rmse double, best boolean")


def score_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out clean rows with the tuned linear model's prediction."""
    table = model_table_for(spark, data_dir)
    tuned = modeling.fit_tuned_lasso(table)
    return modeling.score_linear(tuned, table.test).select(*CLEAN_COLUMNS, "prediction")


def tuned_lasso_delay_model(
    spark: SparkSession, data_dir: str, label: str = LABEL, table: ModelTable | None = None
) -> DataFrame:
    """Chosen regularisation and test RMSE of the cross-validated Lasso."""
    table = table or model_table_for(spark, data_dir, label)
    table.check_trainable()
    tuned = modeling.fit_tuned_lasso(table)
    rmse = rmse_value(modeling.score_linear(tuned, table.test), table.label)
    train, test = table.split_sizes()
    return spark.createDataFrame(
        [(tuned.reg_param, rmse, train, test)], "reg_param double, rmse double, train_rows bigint, test_rows bigint"
    )


def random_forest_delay_model(
    spark: SparkSession, data_dir: str, label: str = LABEL, table: ModelTable | None = None
) -> DataFrame:
    """Test RMSE of a random forest on the tree features, with the split sizes."""
    table = table or model_table_for(spark, data_dir, label)
    table.check_trainable()
    inputs = modeling.tree_rows(table)
    forest = modeling.fit_forest(table, inputs)
    return modeling.split_score(spark, modeling.tree_test_rmse(forest, table, inputs), table)


def boosted_trees_delay_model(
    spark: SparkSession, data_dir: str, label: str = LABEL, table: ModelTable | None = None
) -> DataFrame:
    """Test RMSE of gradient-boosted trees on the tree features, with the split sizes."""
    table = table or model_table_for(spark, data_dir, label)
    table.check_trainable()
    inputs = modeling.tree_rows(table)
    boosted = modeling.fit_boosted(table, inputs)
    return modeling.split_score(spark, modeling.tree_test_rmse(boosted, table, inputs), table)


def run_model_report(
    spark: SparkSession, flights_path: str, airports_path: str | None = None, label: str = LABEL
) -> DataFrame:
    """The whole job from delivered flight files and the airport file to the four-row comparison.

    Without ``airports_path``, the airport lookup file lies in the subfolder
    ``airports`` inside the folder of the flight files.
    """
    flights = read_flight_lines(spark, flights_path)
    airports_path = airports_path or os.path.join(flights_path, "airports")
    return modeling.model_report(modeling.model_table(spark, flights, read_airports(spark, airports_path), label))


def arrival_delay_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline spread and three models' test error over one shared split."""
    return run_model_report(spark, table_path(data_dir, FLIGHTS), table_path(data_dir, AIRPORTS))


# ---------------------------------------------------------------- data quality


def _write_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = new_job_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def unmatched_airport_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of flight lines whose origin or destination is missing from the lookup."""
    found = quality.unmatched_airport_lines(flight_lines(spark, data_dir), airport_lines(spark, data_dir))
    return _write_table(spark, found, "unmatched-airport-lines")


def duplicate_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport codes listed more than once, with copies and distinct coordinate pairs."""
    return quality.duplicate_airport_codes(airport_lines(spark, data_dir))


def airport_coordinate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport rows whose coordinates are missing, unparsable or off the globe."""
    return quality.bad_airport_coordinates(airport_lines(spark, data_dir))


def clock_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of scheduled clock texts by form, and of overnight arrivals."""
    return quality.clock_format_profile(flight_lines(spark, data_dir))


def duplicate_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight lines delivered more than once, with their number of copies."""
    return quality.repeated_lines(flight_lines(spark, data_dir))


def distinct_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw flight table with exact repeated lines removed, written as a table."""
    return _write_table(spark, quality.distinct_lines(flight_lines(spark, data_dir)), "distinct-flight-lines")


def late_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that arrived in a later month's file than the month they describe."""
    return quality.late_lines(flight_lines(spark, data_dir))


def diverted_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diverted flights with their scheduled route, departure delay and whether they carry a label."""
    return quality.diverted_lines(flight_lines(spark, data_dir))


def natural_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose natural key occurs with differing contents."""
    return quality.natural_key_conflicts(flight_lines(spark, data_dir))


def month_folders(spark: SparkSession, table: str) -> dict[str, str]:
    """The newest written folder of each flight month in the flight table at ``table``."""
    newest = {}
    for delivery in committed_batch_folders(spark, table):
        path, fs = hadoop_path(spark, delivery)
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("flight_month="):
                newest[name.removeprefix("flight_month=")] = status.getPath().toString()
    return newest


def _months(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], LANDED_SCHEMA)


def read_merged_flights(spark: SparkSession, table: str) -> DataFrame:
    """The flight table kept by :func:`upsert_flight_table`: the latest line of every flight."""
    return _months(spark, list(month_folders(spark, table).values()))


def upsert_flight_table(spark: SparkSession, table: str, delivered: DataFrame) -> DataFrame:
    """Merge delivered lines into the flight table at ``table`` (created when missing) and return it.

    Only the flight months that the delivery touches are read and written
    again, as new folders; other months stay as they are, and nothing is
    removed.  Merging the same lines again leaves the content unchanged.  A
    table takes one delivery at a time.
    """
    written = month_folders(spark, table)
    touched = {r.m for r in delivered.select(quality.flight_month().alias("m")).distinct().collect()}
    existing = _months(spark, [written[m] for m in sorted(touched & written.keys())])
    merged = quality.merge_flight_lines(existing, delivered).withColumn("flight_month", quality.flight_month())
    deliveries = committed_batch_folders(spark, table)
    folder = batch_folder(table, folder_batch(deliveries[-1]) + 1 if deliveries else 0)
    # Rebalancing writes a few files per month, and splits a month too large for one task.
    merged.hint("rebalance", "flight_month").write.partitionBy("flight_month").mode("errorifexists").parquet(folder)
    return read_merged_flights(spark, table)


def merge_redelivered_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight lines merged into an empty flight table: the latest row per natural key."""
    return upsert_flight_table(spark, new_job_dir(spark, "merged-flights"), spread(flight_lines(spark, data_dir)))


# ---------------------------------------------------------------- feed and sketches


def departure_feed_outcome_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct take-off report with its recorded arrival delay."""
    return feed.recorded_outcomes(feed_reports(spark, data_dir), flight_lines(spark, data_dir))


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of arrival delay over labelled lines, within 0.1% rank error."""
    labelled = drop_null_label(type_flight_lines(flight_lines(spark, data_dir)))
    return sketches.approx_quantiles(labelled, LABEL).select("quantile", F.col(LABEL).alias("arr_delay"))


def approx_aircraft_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct aircraft (tail numbers) per carrier, within about 1%."""
    lines = flight_lines(spark, data_dir).where(F.col("TailNum") != "NA")
    return sketches.approx_distinct_per_group(lines, "UniqueCarrier", "TailNum", 0.01, "aircraft")


# ---------------------------------------------------------------- delay profiles


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late lines and delay minutes by cause, per carrier and flight month."""
    return profiles.delay_cause_breakdown(flight_lines(spark, data_dir))


def taxi_out_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi-out lines, mean and largest value per origin airport."""
    return profiles.taxi_out_by_origin(flight_lines(spark, data_dir))


def model_error_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the tuned Lasso per carrier index, with the test rows scored."""
    table = model_table_for(spark, data_dir)
    table.check_trainable()
    scored = modeling.score_linear(modeling.fit_tuned_lasso(table), table.test)
    err = F.col("prediction") - F.col(LABEL)
    return scored.groupBy("UniqueCarrierInt").agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("rows")
    )


def carrier_route_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-delay summary per carrier and route over the clean flights."""
    # The clean rows with their codes still attached: the same rows the clean
    # table keeps, before the codes are dropped.
    clean_with_codes = drop_incomplete_rows(prepared_flights(spark, data_dir, numbered=False).joined)
    return profiles.route_delay_profile(clean_with_codes)


def hub_departure_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per origin and scheduled hour against mean taxi-out and departure delay."""
    return profiles.departure_congestion(flight_lines(spark, data_dir))


def cancellation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled lines per carrier, flight month and cancellation code."""
    return profiles.cancellation_profile(flight_lines(spark, data_dir))
