"""Session construction and access to shared storage settings."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job in this package relies on: adaptive execution (runtime broadcast decisions,
# partition coalescing and skewed-join splitting) and UTC as the session time zone, because all
# calendar days and hours in the data model are UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "plover", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session (time zone, AQE)."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


@contextmanager
def shuffles_removed_after_use(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of a write as soon as it ends.

    Spark otherwise keeps them until the driver happens to collect its garbage, so a job of many steps would
    hold the shuffles of all of them on disk at once.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the one already set on the
    SparkContext). See :func:`ensure_checkpoint_dir` for sessions where it is unset.
    """
    ensure_checkpoint_dir(spark)
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure the SparkContext has a checkpoint folder.

    The cluster's ``spark.checkpoint.dir`` is always preferred. Only a local-mode session with no
    setting gets a private temporary folder; a cluster session without one is an error, because a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plover-checkpoints-", dir=os.environ.get("TMPDIR", "/tmp")))


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs run through the dataset bindings publish their tables.

    ``spark.plover.output.dir`` wins when set; otherwise a ``plover-tables`` folder inside the
    shared checkpoint folder is used.
    """
    configured = spark.conf.get("spark.plover.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/plover-tables"
