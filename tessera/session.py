"""Spark session defaults and the shared work folder.

Jobs that persist state (result tables, audit tables, stream checkpoints)
write below the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``. Jobs never invent a machine-local folder.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: UTC for all epoch and date arithmetic, ANSI
# semantics, adaptive execution (partition coalescing and skew-join splits).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def scale_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Partition sizing for an input of ``input_bytes`` on ``total_cores`` cores.

    Scans read up to 256 MB per task. Shuffles start with about one partition
    per GB of input (at least three per core, at most 100,000) and adaptive
    execution coalesces them to ~256 MB each and splits skewed ones, so a
    partition fits an executor's memory at any scale.
    """
    gb = 1 << 30
    partitions = min(100_000, max(3 * total_cores, -(-input_bytes // gb)))
    return {
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1 << 30),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
    }


def build_session(master: str | None = None, app_name: str = "tessera",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Compute calendar days, hours and parsed local times in UTC.

    The tables hold UTC instants and every job defines its days in UTC, so
    the session time zone is pinned before a job reads its input.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Taken from ``spark.checkpoint.dir``, else from the context's checkpoint
    folder. When the session names neither, a ``_checkpoints`` folder inside
    the session's table warehouse (``spark.sql.warehouse.dir``, shared storage
    on a cluster) is used and recorded in the session. A cluster whose
    warehouse is a folder of one machine is refused.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and ("://" not in warehouse or warehouse.startswith("file:")):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = join_path(warehouse, "_checkpoints")
    return ensure_checkpoint_dir(spark, root)


def ensure_checkpoint_dir(spark: SparkSession, root: str) -> str:
    """Use ``root`` as checkpoint folder only when the session names none."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    try:
        spark.conf.set("spark.checkpoint.dir", root)
    except Exception:  # some deployments refuse runtime changes of core settings
        log.info("spark.checkpoint.dir not settable at run time; using %s for this context", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint root."""
    root = checkpoint_root(spark)
    return join_path(root, "tessera", job, uuid.uuid4().hex)


def join_path(base: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    if "://" in base:
        return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])
    return os.path.join(base, *parts)


def reliable_checkpoint(df):
    """Checkpoint ``df`` to the shared checkpoint folder, cutting its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
