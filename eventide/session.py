"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Event times are epoch seconds; timestamps are displayed, truncated and
    parsed in UTC so that window labels and report text do not depend on the
    machine's zone.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints and lineage-cutting tables go here so that they
    survive the loss of an executor.  The setting is read from the session.
    Only a single-machine (``local``) session without the setting gets a
    scratch folder of its own; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # scratch folder is as durable as the session itself.
        root = tempfile.mkdtemp(prefix="eventide-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running streaming jobs"
        )
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers.

    Jobs that run Python code inside tasks (grouped pandas state functions)
    need it; the package is zipped on the driver once per application and
    handed to ``addPyFile``, which copies it to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="eventide-pkg-"), "eventide.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


_HDFS_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB instead of the executors' heap.

    Window merges hold one entry per open (window, key), which at scale does
    not fit in memory; RocksDB keeps it on local disk and checkpoints only the
    changes.  A provider the session already names is left alone; the choice
    is recorded in each query's checkpoint on its first run.
    """
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", _HDFS_STATE)
    if current == _HDFS_STATE:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB_STATE)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
