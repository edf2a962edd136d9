"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from importlib import resources

import duckdb

TABLES = ("flight_records", "airports", "departure_feed")


def reference_sql(name: str) -> str:
    return resources.files("delaycast.plans").joinpath("sql", f"{name}.sql").read_text()


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k, digits), _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 6) -> None:
    got = normalized([tuple(r) for r in spark_df.collect()], digits)
    want = normalized(duckdb_rows(data_dir, sql), digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
