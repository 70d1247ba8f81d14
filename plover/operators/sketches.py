"""Approximate summaries: percentiles, distinct counts and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error of percentile_approx is 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_percentiles(
    df: DataFrame, column: str, ps: Sequence[float], value_type: str, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """One row per ``p``: a value whose rank is within ``1/accuracy`` of ``p`` of the population.

    ``percentile_approx`` merges per-partition quantile summaries, so no task sees all values.
    """
    arr = F.percentile_approx(F.col(column), F.array(*[F.lit(float(p)) for p in ps]), accuracy)
    summary = df.where(F.col(column).isNotNull()).agg(arr.alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("_v").alias("value"))
    return summary.select(F.explode(pairs).alias("_z")).select(
        F.col("_z.p").cast("double").alias("p"), F.col("_z.value").cast(value_type).alias("value")
    )


def approx_distinct_per_key(df: DataFrame, key: str, value: str, out: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null ``value`` per non-null ``key``."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.approx_count_distinct(value, rsd).cast("bigint").alias(out))
    )


def heavy_hitters(df: DataFrame, key: str, share: float, out: str) -> DataFrame:
    """Keys holding at least ``share`` of the rows with a non-null key, with their counts.

    Counts are combined map-side, so the hottest key costs one partial count per task. The total
    is a single scalar, read once.
    """
    keyed = df.where(F.col(key).isNotNull())
    total = keyed.count()
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return counts.where(F.col(out) >= F.lit(share * total))
