"""Clean vector tables and row blocks for searches over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectors of a search are dealt into blocks of about so many rows, each small enough for one task.
BLOCK_ROWS = 8_192
QUERY_ROWS = 512


def usable_vectors(table: DataFrame, vector: str = "embedding", below: float = float("inf")) -> DataFrame:
    """``id, vector, size`` of all vectors whose components are finite numbers smaller than ``below``.

    Null vectors, empty ones and rows without an id take no part. Rows that repeat an id count once, with
    the vector that sorts first.
    """
    values = F.transform(vector, lambda x: x.cast("double"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(below)))
    rows = table.select(F.col("vec_id").cast("long").alias("id"), values.alias("vector")).where("id is not null and size(vector) > 0").where(fine)
    return rows.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))


def block_of(row_id: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(row_id), F.lit(blocks)).cast("int")
