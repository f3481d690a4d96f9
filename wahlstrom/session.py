"""Session settings and storage locations shared by every job.

Jobs receive the caller's ``SparkSession``; they never build their own. The
settings applied here are runtime SQL options, so they are safe to set on a
shared session:

* UTC session time zone, so calendar dates derived from instants do not
  depend on the cluster's locale.
* Arrow batches of at most 16 MB, unless the session sets a limit, because a worker
  and its executor hold several copies of a batch.
* Listings of many folders in as many tasks as a shuffle has, unless the session sets a
  number, because Spark starts one task for nearly every folder.
* Adaptive query execution, so shuffle partition counts and join strategies
  are re-planned from runtime statistics (skewed keys are split as well).

Written tables live under a *lake root*. It is taken from the session option
``wahlstrom.lake`` when set; otherwise from ``spark.checkpoint.dir`` (the
shared folder a cluster names for lineage cuts). Only a local-mode session
without either setting gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_OPTION = "wahlstrom.lake"
CHECKPOINT_OPTION = "spark.checkpoint.dir"
ARROW_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
LISTING_TASKS_OPTION = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_RUNTIME_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on and return the session."""
    for key, value in _RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if spark.conf.get(ARROW_BYTES_OPTION, None) is None:
        spark.conf.set(ARROW_BYTES_OPTION, str(16 << 20))
    if spark.conf.get(LISTING_TASKS_OPTION, None) is None:
        spark.conf.set(LISTING_TASKS_OPTION, spark.conf.get("spark.sql.shuffle.partitions"))
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a fresh temporary one only in local mode."""
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_OPTION, None)
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for checkpoints"
        )
    folder = tempfile.mkdtemp(prefix="wahlstrom-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def lake_root(spark: SparkSession) -> str:
    """Root folder for silver, gold and serving tables."""
    configured = spark.conf.get(LAKE_OPTION, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/wahlstrom-lake"


def run_lake(spark: SparkSession, tables_root: str, job: str) -> str:
    """The lake folder of one job over ``tables_root``.

    With ``wahlstrom.lake`` set it is always the same, so a later run replaces the tables of an
    earlier one and an ingest goes on where it stopped. Otherwise every run gets a new folder. Jobs and
    inputs never share one, so they never see each other's partitions.
    """
    stem = os.path.basename(tables_root.rstrip("/")) or "tables"
    digest = hashlib.sha1(tables_root.encode("utf-8")).hexdigest()[:8]
    folder = f"{lake_root(spark)}/{stem}-{digest}/{job}"
    return folder if spark.conf.get(LAKE_OPTION, None) else f"{folder}/{uuid.uuid4().hex[:12]}"


def table_path(tables_root: str, name: str) -> str:
    """Path of a landed input table (one Parquet dataset per name)."""
    return f"{tables_root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` on its file system, unless it exists."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)
