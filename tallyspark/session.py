"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings every job expects. ANSI mode makes bad casts raise
# (operators use try_* where a value may not parse); UTC makes date
# boundaries independent of the machine; AQE re-plans joins and splits
# skewed partitions at runtime. Sorts and aggregates take 10 to 25 times the
# memory of the compressed rows they read, so the bytes a task reads are
# bounded: larger tables make more tasks, not larger ones. The JVM doesn't
# compile methods of over 8,000 bytes, so such generated code is not used.
RUNTIME_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A JSON object may repeat a key; the last entry counts.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}

# Partitions a shuffle starts with, at least; AQE joins small ones.
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
LEAST_PARTITIONS = 200

# Sizing for a large cluster: more initial shuffle partitions.
CLUSTER_CONF = {"spark.sql.shuffle.partitions": "4000", INITIAL_PARTITIONS: "4000"}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the ledger operators depend on."""
    for k, v in RUNTIME_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    if int(spark.conf.get(INITIAL_PARTITIONS, None) or 0) < LEAST_PARTITIONS:
        spark.conf.set(INITIAL_PARTITIONS, str(LEAST_PARTITIONS))
    return spark


def build_session(master: str | None = None, app: str = "tallyspark",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the ledger's settings; on a cluster, pass no master to get cluster sizing."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    sizing = {} if master else dict(CLUSTER_CONF)
    if shuffle_partitions:
        sizing["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    b = b.config("spark.ui.enabled", "false")
    for k, v in {**RUNTIME_CONF, **sizing, **(conf or {})}.items():
        b = b.config(k, v)
    return configure(b.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, table versions and exports.

    It is the folder the session names in ``spark.checkpoint.dir``; every
    executor can reach it, unlike a machine-local temporary folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.sparkContext.getCheckpointDir()
        except Exception:
            d = None
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tallyspark/{job}/{uuid.uuid4().hex}"
