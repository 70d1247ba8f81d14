"""Intermediate tables of jobs with many steps."""

from __future__ import annotations

from plover.llm.common import WorkTables


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if name.endswith(".data") and "shuffle_" in name}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    saved = WorkTables(spark, "test").save(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count(), "counts")
    assert not _shuffle_files(spark) - before
    assert saved.count() == 7
