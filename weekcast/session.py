"""Session helpers: build a configured SparkSession and find the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "weekcast",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    Adaptive execution coalesces small shuffles and splits skewed join partitions at run
    time; the session time zone is UTC so dates and timestamps round-trip unchanged.
    ``checkpoint_dir`` is applied only when the cluster has not named one already.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.conf.set(CHECKPOINT_CONF, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder the cluster names for checkpoints and intermediate tables."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # The table warehouse is the other shared location every session names.
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        root = warehouse.rstrip("/") + "/_weekcast_work" if warehouse else None
    if not root and required:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints and "
            "intermediate tables before running jobs that write them"
        )
    if root and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared checkpoint folder; ``unique`` appends a fresh run id."""
    root = checkpoint_root(spark).rstrip("/")
    pieces = ["weekcast", *parts]
    if unique:
        pieces.append(f"run-{uuid.uuid4().hex[:12]}")
    return root + "/" + "/".join(pieces)


def default_parallelism(spark: SparkSession) -> int:
    """Number of concurrent model fits to submit from the driver."""
    try:
        return max(2, min(16, spark.sparkContext.defaultParallelism))
    except Exception:
        return int(os.environ.get("WEEKCAST_FIT_THREADS", "4"))
