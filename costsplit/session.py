"""Session settings and the shared work folder.

``build_session`` is a convenience for local runs and tests. On a cluster the
session comes from the platform; the library only reads its settings.

Jobs that write tables (the incremental cost table, its checkpoint, the
directory and budget tables, streaming state) put them under the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage
visible to every executor. Only a local-mode session without that setting
gets a fresh temporary folder, so a cluster job never writes to a
machine-local disk by accident.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LOCAL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "costsplit") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in LOCAL_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, from ``spark.checkpoint.dir``.

    When the session has none and runs in local mode, a new temporary folder
    is created and registered as the checkpoint folder.
    """
    current = None
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage before running this job")
    folder = tempfile.mkdtemp(prefix="costsplit-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
