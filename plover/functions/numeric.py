"""Numeric column expressions with explicit precision rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readings are stored in tenths of the element's unit.
TENTH = 0.1


def float32_scaled(value: Column, factor: float = TENTH) -> Column:
    """``float32(value) * float32(factor)`` in float32 arithmetic (13 gives 1.3000001)."""
    return (value.cast("float") * F.lit(factor).cast("float")).cast("float")


def float32_ratio(numerator: Column, denominator: Column) -> Column:
    """``float32(n) / float32(d)`` rounded to float32."""
    return (numerator.cast("float") / denominator.cast("float")).cast("float")


def truncated_mean_agg(value: str) -> Column:
    """Aggregate: 64-bit sum of the non-null values ``div`` their count.

    SQL ``div`` truncates toward zero (-7 div 2 is -3, where floor would give -4). A group with no
    non-null value has a null sum, so the result is null there.
    """
    return F.expr(f"sum(cast(`{value}` as bigint)) div count(`{value}`)")


def cosine(dot: Column, norm_a_sq: Column, norm_b_sq: Column) -> Column:
    """``dot / (sqrt(a) * sqrt(b))`` exactly as written (never simplified), in double."""
    return dot.cast("double") / (F.sqrt(norm_a_sq.cast("double")) * F.sqrt(norm_b_sq.cast("double")))


def cosine_or_zero(dot: Column, norm_a_sq: Column, norm_b_sq: Column) -> Column:
    """As :func:`cosine`, but 0.0 when the denominator is 0."""
    den = F.sqrt(norm_a_sq.cast("double")) * F.sqrt(norm_b_sq.cast("double"))
    return F.when(den == 0, F.lit(0.0)).otherwise(dot.cast("double") / den)
