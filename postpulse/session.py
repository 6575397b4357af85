"""Spark session settings and the shared work folder.

Jobs that store tables, checkpoints or stream state do so under the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be on shared,
durable storage so that a lost executor or a restarted driver finds it again.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: UTC session time zone (all timestamps in the
#: data are UTC), adaptive execution for runtime re-planning and skew joins,
#: and Arrow for the few pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


#: Settings for large clusters (hundreds of executors, tens of terabytes):
#: start with many shuffle partitions and let adaptive execution coalesce
#: them towards 256 MB each, read files in 256 MB splits, and split join
#: partitions that are 5x the median and above 512 MB (hot event ids).
#: Broadcast joins stay at the default 10 MB threshold, applied by adaptive
#: execution on measured sizes only.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "postpulse", master: str | None = None,
                  conf: dict[str, str] | None = None, large_cluster: bool = False
                  ) -> SparkSession:
    """Return a session with :data:`RECOMMENDED_CONF` (and, with
    ``large_cluster``, :data:`LARGE_CLUSTER_CONF`) plus ``conf`` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {**RECOMMENDED_CONF, **(LARGE_CLUSTER_CONF if large_cluster else {})}
    for key, value in {**base, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session running in local mode without one gets a fresh folder of its
    own (everything runs on this machine anyway). On a cluster the setting is
    required: a machine-local default would not survive the loss of the
    machine, so this raises instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared durable storage")
        root = tempfile.mkdtemp(prefix="postpulse-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Store an intermediate result that several branches of a job read.

    The rows are written once as a reliable checkpoint under the checkpoint
    folder: durable, and the lineage before it is cut, so a lost executor
    never recomputes the work behind it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
