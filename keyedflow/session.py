"""Session settings and shared work folders.

The library never picks storage locations on its own: folders that jobs
write (sinks, quarantines, stream checkpoints) live under the cluster's
shared checkpoint folder, ``spark.checkpoint.dir``.  Only on a local
master with no such setting (tests, a laptop) does the library create a
private temporary folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings keyedflow jobs are written for: UTC times, adaptive execution
#: (partition coalescing, skew splitting for joins, size-checked broadcasts
#: at run time), Arrow for the few Python steps, and the RocksDB state
#: store, which keeps stream state off the JVM heap and spills to disk.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "keyedflow",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra_conf or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the master is local, a private temporary
    folder is created and registered; on a cluster that is an error,
    because a machine-local folder is invisible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; keyedflow needs a shared folder "
            "for checkpoints and job outputs on a cluster")
    root = tempfile.mkdtemp(prefix="keyedflow-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/keyedflow-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str = "round"):
    """Cut ``df``'s lineage by writing it as a table in the shared folder.

    Used by iterative jobs so that each round starts from stored data
    instead of re-planning (and re-running) every earlier round.  A written
    table costs one Spark job, where a reliable ``checkpoint()`` of an
    uncached DataFrame costs two; like a checkpoint, it survives the loss
    of any executor.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
