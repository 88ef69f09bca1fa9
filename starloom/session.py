"""Spark session settings and shared-folder helpers.

Jobs never pick a machine-local scratch folder on their own: anything a job
writes to cut lineage goes under the folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is missing (a local test
session) does :func:`ensure_checkpoint_dir` fill it in.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings that every session of the library wants: adaptive execution for
# runtime re-planning (partition coalescing, skew-join splitting and
# sort-merge to broadcast conversion based on measured shuffle sizes), UTC so
# that timestamps without zone print as stored, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "starloom",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder; a local session without one gets a temporary folder.

    On a cluster executors cannot share the driver's temporary folder, so a
    missing setting is an error there.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors of {master} share")
        path = tempfile.mkdtemp(prefix="starloom-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


# Layout version of the folders jobs keep between runs; a change of layout
# takes new folders instead of reading ones written in the old layout.
LAYOUT_VERSION = 5


def stable_path(spark: SparkSession, label: str, source: str) -> str:
    """A folder under the shared checkpoint folder that is the same on every
    run over the same ``source``, for jobs whose reruns must replace their
    earlier output rather than add to it."""
    import hashlib
    base = ensure_checkpoint_dir(spark)
    tag = hashlib.sha1(f"{LAYOUT_VERSION}|{source}".encode("utf-8")).hexdigest()[:12]
    return os.path.join(base, label, tag)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system (local, HDFS or object store)."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote in this run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path`` on the cluster's file system."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()
