"""Keyed counts, totals, means and top-k rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.functions.numeric import truncated_mean_agg


def truncated_mean(df: DataFrame, key: str, value: str, out: str = "mean") -> DataFrame:
    """Mean of ``value`` per ``key`` as a 64-bit integer truncated toward zero, sorted by key.

    Every row counts (no de-duplication); null values add to neither the sum nor the count, and a
    null key forms its own group. The aggregate is algebraic, so Spark combines it map-side and a
    hot key costs no more than any other.
    """
    return df.groupBy(key).agg(truncated_mean_agg(value).alias(out)).orderBy(F.col(key).asc_nulls_first())


def value_counts(df: DataFrame, column: str, out: str = "n") -> DataFrame:
    """Number of rows per distinct value of ``column`` (null is a value), least frequent first."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias(out))
        .orderBy(F.col(out).asc(), F.col(column).asc_nulls_first())
    )


def exact_total(df: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    """Exact decimal sum of ``value`` per ``key`` (null when every value is null), smallest first.

    Amounts stay decimal end to end, so no binary floating point ever rounds a total.
    """
    return (
        df.groupBy(key)
        .agg(F.sum(value).alias(out))
        .orderBy(F.col(out).asc_nulls_first(), F.col(key).asc_nulls_first())
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with a 1-based ``rank``.

    ``orderBy(...).limit(k)`` is planned as a partial top-k in every task followed by a final
    merge of at most ``k`` rows per task, so no global sort of the input ever happens.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group in ``order`` with a 1-based ``rank``.

    The ``row_number() <= k`` filter lets Spark insert a partial per-group limit before the
    shuffle, so a group with millions of candidates sends only ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def lookup_count(df: DataFrame, key: str, value, out_key: str, out: str = "n") -> DataFrame:
    """Exactly one row: ``value`` and the number of rows whose ``key`` equals it (0 when none)."""
    matched = df.where(F.col(key) == F.lit(value)).agg(F.count(F.lit(1)).alias(out))
    return matched.select(F.lit(value).cast("bigint").alias(out_key), F.col(out))
