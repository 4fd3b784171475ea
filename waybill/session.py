"""Spark session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on.  Adaptive execution re-plans joins and
# shuffle sizes from runtime statistics and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def cluster_conf(total_cores: int) -> dict[str, str]:
    """Settings for large clusters, sized from the total executor cores.

    Shuffles start wide (several partitions per core) and adaptive execution
    coalesces them towards a target partition size rather than towards
    parallelism, so partitions stay small enough to avoid spilling at any
    data size.  Skewed join partitions (such as the scanner feed's
    placeholder shipment id) are split at runtime.  Streaming state lives in
    RocksDB so per-key state (seen event ids, per-shipment aggregates) is not
    limited by executor heap.
    """
    return {
        "spark.sql.shuffle.partitions": str(max(200, 4 * total_cores)),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def build_session(master: str | None = None, app: str = "waybill",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Master and shuffle partitions stay as ``spark-submit`` set them unless given.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it so that every
    executor can read them and lineage can be cut safely.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        path = fallback
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name below the shared work folder."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """Cut a DataFrame's lineage with a reliable checkpoint in the shared folder.

    The SparkContext is pointed at the session's ``spark.checkpoint.dir``
    when it has no checkpoint folder of its own yet.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_dir(df.sparkSession))
    return df.checkpoint(eager=True)
