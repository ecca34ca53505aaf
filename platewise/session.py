"""Session construction and the shared storage locations the jobs write to."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

# Settings every platewise session wants: adaptive execution (runtime
# coalescing and skew-join splitting) and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


# Settings for clusters reading tens of terabytes.  Shuffles start with many
# partitions (a 20 TB shuffle gives ~1.2 GB each) and adaptive execution
# coalesces them towards the advisory size; scans read 512 MB splits; a
# partition five times the median and over 512 MB counts as skewed and is
# split; stream state lives in RocksDB instead of executor memory.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "16384",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "platewise", master: str | None = None,
                  conf: dict[str, str] | None = None,
                  large_scale: bool = False) -> SparkSession:
    """Create (or reuse) a session with the platewise defaults applied;
    ``large_scale`` adds LARGE_SCALE_CONF.  Explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = LARGE_SCALE_CONF if large_scale else {}
    for key, value in {**DEFAULT_CONF, **sized, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables and stream state.

    The cluster names its shared folder in ``spark.checkpoint.dir``; when that
    is unset the session's table warehouse is used, which is shared storage
    on any cluster that keeps tables.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if root is None:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root is None:
        root = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return root.rstrip("/") + "/platewise"


def source_tag(source: str) -> str:
    """Short, stable, identifier-safe name for a raw-data folder.

    Tables and stream state derived from different source folders must not
    overwrite each other, so their locations carry this tag.
    """
    base = re.sub(r"[^0-9A-Za-z]+", "_", source.rstrip("/").rsplit("/", 1)[-1]).strip("_")
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:8]
    return f"{base or 'src'}_{digest}".lower()


def state_path(spark: SparkSession, *parts: str) -> str:
    """Location under the shared root for a job's durable state."""
    return "/".join([storage_root(spark), *parts])
