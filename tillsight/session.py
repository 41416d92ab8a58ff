"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions (a hot customer name) and turns a
# shuffle join into a broadcast one when a side proves small at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    # MIN/MAX/COUNT without filters (the current maximum id before an append)
    # are answered from Parquet footers instead of a scan.
    "spark.sql.parquet.aggregatePushdown": "true",
}


# Cluster shuffle sizing: shuffles start wide and adaptive execution merges
# them to about 256 MB per task, so a 100 TB aggregation keeps tasks within
# executor memory while a small one ends up with a handful of tasks.
CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    # The keys that streams have seen lie on the executors' disks, and a micro-batch saves only
    # what it changed of them.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tillsight") -> SparkSession:
    """Create (or reuse) a session with the recommended settings; the cluster
    shuffle sizing applies unless the master is local."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if not spark.sparkContext.master.startswith("local"):
        for key, value in CLUSTER_CONF.items():
            spark.conf.set(key, value)
    return spark


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Taken from the session's ``spark.checkpoint.dir``, which a cluster points at
    shared storage. The SparkContext checkpoint directory is used as a fallback.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(or call spark.sparkContext.setCheckpointDir)"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_state_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh sub-folder of the shared state root for one run of a job."""
    return f"{state_root(spark)}/tillsight/{purpose}-{uuid.uuid4().hex[:12]}"
