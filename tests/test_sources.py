"""Reading delivered CSV files: several files, header check, typing round trip."""

from __future__ import annotations

import os

import pytest

from delaycast.operators.typing import type_flight_lines
from delaycast.plans.jobs import ingest_flight_files
from delaycast.sources.airports import read_airports_csv
from delaycast.sources.flights import ONTIME_COLUMNS, read_flight_csv


def write_csv(path, header, rows):
    with open(path, "w") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join("" if v is None else v for v in r) + "\n")


def sample_rows(spark, data_dir, n):
    df = spark.read.parquet(os.path.join(data_dir, "flight_records.parquet")).select(*ONTIME_COLUMNS)
    return [tuple(r) for r in df.collect()[:n]]


def test_csv_files_read_as_text_and_typed(spark, tiny, scratch):
    rows = sample_rows(spark, tiny, 300)
    for i in range(3):
        write_csv(os.path.join(scratch, f"ontime_{i}.csv"), ONTIME_COLUMNS, rows[i * 100 : (i + 1) * 100])
    raw = read_flight_csv(spark, os.path.join(scratch, "*.csv"))
    assert raw.count() == 300
    assert all(f.dataType.typeName() == "string" for f in raw.schema.fields if f.name != "src_line")
    typed = type_flight_lines(raw)
    expected = type_flight_lines(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ONTIME_COLUMNS)))
    # An empty CSV field reads back as null, as in the delivered files.
    assert sorted(map(tuple, typed.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    out = os.path.join(scratch, "typed")
    assert ingest_flight_files(spark, os.path.join(scratch, "*.csv"), out).count() == 300


def test_header_in_other_order_fails(spark, tiny, scratch):
    rows = sample_rows(spark, tiny, 10)
    write_csv(os.path.join(scratch, "a.csv"), ONTIME_COLUMNS, rows)
    swapped = ONTIME_COLUMNS[:]
    swapped[0], swapped[1] = swapped[1], swapped[0]
    write_csv(os.path.join(scratch, "b.csv"), swapped, [(r[1], r[0], *r[2:]) for r in rows])
    with pytest.raises(Exception):
        read_flight_csv(spark, os.path.join(scratch, "*.csv")).collect()


@pytest.mark.parametrize("change", ["renamed", "swapped", "extra"])
def test_header_of_a_column_that_is_not_used_is_checked(spark, tiny, scratch, change):
    rows = sample_rows(spark, tiny, 10)
    at, other = ONTIME_COLUMNS.index("AirTime"), ONTIME_COLUMNS.index("TaxiIn")
    header = ONTIME_COLUMNS[:]
    if change == "renamed":
        header[at] = "FlyTime"
    elif change == "swapped":
        header[at], header[other] = header[other], header[at]
    else:
        header, rows = [*header, "More"], [(*r, "1") for r in rows]
    write_csv(os.path.join(scratch, "a.csv"), header, rows)
    with pytest.raises(Exception):
        ingest_flight_files(spark, os.path.join(scratch, "*.csv"), os.path.join(scratch, "typed"))


def test_airport_csv(spark, scratch):
    path = os.path.join(scratch, "airports.csv")
    # Made-up airports for the test.
    with open(path, "w") as f:
        f.write("iata,airport,city,state,country,lat,long\n")
        f.write('AAA,"Made-up Field, East",Town,ST,USA,30.5,-90.25\n')
        f.write("BBB,Other,,,USA,NA,\n")
    got = sorted(map(tuple, read_airports_csv(spark, path).select("iata", "lat", "long").collect()))
    assert got == [("AAA", "30.5", "-90.25"), ("BBB", "NA", None)]
