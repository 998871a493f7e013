"""Where jobs keep their intermediate and output folders.

Jobs that need scratch space (stream checkpoints, staged results) place it
under the shared folder the cluster names in ``spark.checkpoint.dir``, never
in a machine-local temporary folder, so that any executor can read it after
another is lost.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``); only a local-mode
    session without one gets a fresh temporary folder, since there the driver
    and the executors share one machine.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: name a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="txlens-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_folder(spark)}/txlens/{label}-{uuid.uuid4().hex[:12]}"


# Session settings suggested for large inputs; apply them when building the
# session, e.g. ``SparkSession.builder.config(map=SCALE_SETTINGS)``.
SCALE_SETTINGS: dict[str, str] = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Start with many shuffle partitions and let the adaptive planner merge them.
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.files.maxPartitionBytes": "256m",
    # The curated/rejected split writes two folders per task; writing them
    # side by side avoids sorting each task's rows by outcome first.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    # Streaming state on local disk with incremental checkpoints.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
}
