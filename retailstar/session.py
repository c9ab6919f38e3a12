"""Session and shared-folder helpers.

Every intermediate that must outlive a task (checkpoints, staging tables,
warehouses created by the example jobs) lives under the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``.  Only when that setting is
absent, as in a local test run, a fresh private folder is made and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def get_session(app: str = "retailstar", master: str | None = None,
                shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Wall-clock timestamps are zoneless, so the session runs in UTC; AQE is on
    so that shuffle partitions coalesce and skewed join partitions are split
    at run time.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs depend on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    checkpoint_root(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set to a private local folder if unset."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    root = tempfile.mkdtemp(prefix="retailstar-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder path for one job run under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
