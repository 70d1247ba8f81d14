"""Helpers shared by the corpus operators: table access, the hold-out fold and work tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.session import checkpoint_dir, shuffles_removed_after_use
from plover.sources.tables import table_path

# Wraps the caller's own columns while an operator adds its own, so names can never clash.
ROW = "row"


def read_columns(spark: SparkSession, folder: str, table: str, columns: list[str]) -> DataFrame:
    """The named columns of one table of a dataset folder."""
    return spark.read.parquet(table_path(folder, table)).select(*columns)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file, read on the driver so that executors need no copy of the folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that no model learns from (a third of all ids)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def packed(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct; ``select("row.*")`` brings them back unchanged."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(ROW)


class WorkTables:
    """Intermediate tables of one job, written to the folder that all executors share.

    A written table cuts the lineage, so losing an executor never repeats the steps before it, and
    later steps can read it several times without recomputing it. ``drop`` removes tables of this
    object that are no longer needed; the rest lie in one folder named by ``path``, which can go
    once the job's result has been stored.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = f"{checkpoint_dir(spark).rstrip('/')}/plover-work/{job}-{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
        """Write ``df`` and return the written table. ``zstd`` saves disk, but readers hold more memory."""
        folder = f"{self.path}/{name}"
        with shuffles_removed_after_use(self.spark):
            df.write.option("compression", compression).parquet(folder)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(folder)

    def drop(self, name: str) -> None:
        if name in self._made:
            self._made.remove(name)
            jvm = self.spark.sparkContext._jvm
            target = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)

    def drop_all_but(self, *names: str) -> None:
        """Drop every table of this object that the job's result doesn't read."""
        for name in self._made - set(names):
            self.drop(name)
