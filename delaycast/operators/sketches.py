"""Approximate statistics with stated error bounds, from mergeable sketches.

Quantiles use Spark's Greenwald-Khanna summaries and distinct counts use
HyperLogLog++; both are built per task and merged, so a hot group never
gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def approx_quantiles(
    df: DataFrame, col: str, quantiles: tuple[float, ...] = QUANTILES, rank_error: float = 0.001
) -> DataFrame:
    """One row per quantile ``q``: an input value whose rank is within ``rank_error * n`` of ``q * n``.

    Estimates are taken from one sketch, so they never decrease as ``q`` grows.
    """
    accuracy = max(1, int(round(1.0 / rank_error)))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = df.where(F.col(col).isNotNull() & ~F.isnan(col)).agg(
        F.percentile_approx(col, qs, accuracy).alias("v")
    )
    return est.select(F.posexplode("v").alias("i", "value")).select(
        qs[F.col("i")].alias("quantile"), F.col("value").cast("double").alias(col)
    )


def approx_distinct_per_group(
    df: DataFrame, group: str, col: str, relative_error: float = 0.01, out: str = "distinct"
) -> DataFrame:
    """Estimated distinct non-null values of ``col`` per non-null ``group``."""
    return (
        df.where(F.col(group).isNotNull() & F.col(col).isNotNull())
        .groupBy(group)
        .agg(F.approx_count_distinct(col, rsd=relative_error).cast("bigint").alias(out))
    )
