"""Session settings the jobs rely on, and the shared folder for checkpoints and state."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# SQL settings every job needs for correct results. They are runtime settings, so they are applied
# to whatever session the caller hands in.
REQUIRED_SQL_CONF = {
    # All timestamps are UTC instants; dates and hours are taken in UTC unless a job says otherwise.
    "spark.sql.session.timeZone": "UTC",
    # A key repeated inside one JSON object takes its last value instead of failing the parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Maps built from data keep the last value of a repeated key.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # Writes partitioned by batch replace only the partitions they write.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Settings for scale: runtime re-planning, skew splitting and runtime broadcast of measured small sides.
SCALE_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keyed stream state lives on disk, so it may outgrow the memory of the executors.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in {**SCALE_SQL_CONF, **REQUIRED_SQL_CONF}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "stewardry", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the required settings; used by tests and local runs."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Checkpoint files of DataFrames that are no longer referenced are removed by Spark itself.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**SCALE_SQL_CONF, **REQUIRED_SQL_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
    fresh folder of its own; a cluster session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="stewardry-state-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root
