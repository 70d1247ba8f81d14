"""Id-to-name tables, dense id assignment and name attachment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plover.session import ensure_checkpoint_dir


def latest_by_key(df: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """One row per ``key`` carrying ``columns`` from the row with the greatest ``order``.

    ``max_by`` over a struct is an ordinary aggregate with a map-side combine, so repeated keys
    never gather in one task before they are reduced.
    """
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("_latest")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"_latest.{c}").alias(c) for c in columns])


def attach(df: DataFrame, names: DataFrame, left_on: str, right_on: str, columns: Sequence[str]) -> DataFrame:
    """Left-join ``columns`` of a one-row-per-key ``names`` table; missing keys give nulls.

    ``names`` must have unique keys (use :func:`latest_by_key`), so the join never multiplies rows.
    Spark's adaptive execution broadcasts it when its measured size is small.
    """
    right = names.select(F.col(right_on).alias("_attach_key"), *columns)
    return df.join(right, F.col(left_on) == F.col("_attach_key"), "left").drop("_attach_key")


def dense_ids(
    df: DataFrame,
    key: str,
    first_seen: str,
    id_col: str = "idx",
    first_seen_col: str = "first_seen",
    buckets: int | None = None,
) -> DataFrame:
    """Dense ids 0..n-1 for the distinct non-null ``key`` values in first-seen order.

    Keys are ordered by their least ``first_seen`` value, ties by key in binary order. The
    numbering avoids a single-task window over every key: keys are range-partitioned on the sort
    order, numbered within each partition, and each partition adds the total size of the
    partitions before it (a table with one row per partition, broadcast because its size is the
    partition count). ``buckets`` defaults to the session's shuffle partition count.
    """
    if buckets is None:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(first_seen).alias(first_seen_col))
    ranged = firsts.repartitionByRange(buckets, F.col(first_seen_col), F.col(key)).withColumn(
        "_part", F.spark_partition_id()
    )
    # Range borders come from a sample. Stored once, numbers and offsets always see the same ranges.
    ensure_checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint()
    local = ranged.withColumn(
        "_local",
        F.row_number().over(Window.partitionBy("_part").orderBy(F.col(first_seen_col), F.col(key))) - 1,
    )
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.select(
        F.col(key), (F.col("_offset") + F.col("_local")).cast("bigint").alias(id_col), F.col(first_seen_col)
    )


def one_key_lookup(table: DataFrame, key: str, value, columns: Sequence[str], key_type: str = "bigint") -> DataFrame:
    """Exactly one row for ``value``: its ``columns`` from ``table`` or nulls when it is absent."""
    probe = table.sparkSession.range(1).select(F.lit(value).cast(key_type).alias(key))
    return probe.join(table.where(F.col(key) == F.lit(value)), key, "left").select(key, *columns)

