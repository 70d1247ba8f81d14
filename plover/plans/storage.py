"""Table publishing on shared storage.

* :func:`write_table` - plain Parquet write (overwrite), optionally partitioned; rerunning it over
  the same input leaves the same files.
* :func:`publish` / :func:`read_published` - versioned tables: a new version is written to its own
  folder and only becomes visible when an empty commit marker for it is created, so readers switch
  from the old version to the new one in a single step and never see a half-written table.
* :func:`step_done` - whether a step's output was committed (Spark writes ``_SUCCESS`` last).

File-system calls go through the Hadoop FileSystem of the session, so the same code works on HDFS,
object stores and local disks.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.session import output_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (creation of one file is atomic)."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def dataset_folder(spark: SparkSession, base: str) -> str:
    """Output folder for jobs over dataset ``base``; different inputs never share a folder."""
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{tag}"


# Rows per output file; a large partition is split into several files of at most this size.
MAX_RECORDS_PER_FILE = 5_000_000


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, sort_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, optionally partitioned by ``partition_by``.

    The rows of a partitioned table are first rebalanced by its partition columns: small partitions are
    written by one task each, and large ones are split among several. Files are also capped at
    ``MAX_RECORDS_PER_FILE`` rows. ``sort_by`` orders the rows within each file, so that a reader who looks
    for a few values can skip most of it.
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    if sort_by:
        df = df.sortWithinPartitions(*(partition_by or []), *sort_by)
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# Folders that this process has written and may therefore delete again.
_own: set[str] = set()


def written_here(path: str) -> None:
    """Note that this process has written the folder ``path``."""
    _own.add(path)


def remove_own(spark: SparkSession, paths: list[str]) -> None:
    """Delete those of ``paths`` that this process has written; the others stay as they are."""
    for path in paths:
        if path in _own:
            fs, jpath = _fs(spark, path)
            fs.delete(jpath, True)
            _own.remove(path)


def step_done(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS")


def publish(
    df: DataFrame, base: str, source: str = "", partition_by: list[str] | None = None, sort_by: list[str] | None = None
) -> str:
    """Write ``df`` as a new version of the table at ``base`` and make it current.

    The version's name ends with ``source``, so a job can tell what the current version was made from.
    """
    spark = df.sparkSession
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}-{source}"
    folder = f"{base}/versions/{version}"
    write_table(df, folder, partition_by, sort_by)
    written_here(folder)
    touch(spark, f"{base}/_commits/{version}")
    return folder


def current_version(spark: SparkSession, base: str) -> str | None:
    commits = list_names(spark, f"{base}/_commits")
    return commits[-1] if commits else None


def read_published(spark: SparkSession, base: str, schema: str | None = None) -> DataFrame:
    """The current version of a table written by :func:`publish`.

    A partitioned table without rows has no files to take a ``schema`` from, so its reader names it.
    """
    version = current_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"no committed version under {base}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{base}/versions/{version}")
