"""Session helpers: a local session for development, and the shared work
folder that jobs write tables and stream checkpoints into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    app: str = "helioguard",
    max_partition_bytes: str = "4m",
) -> SparkSession:
    """A local session with the settings the jobs expect: UTC session time
    zone, adaptive execution, no web UI. On one machine the input tables
    are a few megabytes, so input splits are made small enough to keep
    every core busy, while many small files are still packed into one
    split; on a cluster keep Spark's default split size and build the
    session as usual, the jobs read nothing else from it."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        .config("spark.sql.files.openCostInBytes", "256k")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none and runs in local mode, the context's
    checkpoint folder is used, or a fresh local one is set. On a cluster
    the setting (or a checkpoint folder set on the context) is required,
    because a machine-local folder would not survive the loss of an
    executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a shared folder for job outputs")
        # The setting is fixed once the session starts, so a local run
        # without it gets a local checkpoint folder on the context instead.
        root = tempfile.mkdtemp(prefix="helioguard-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored under the shared checkpoint folder,
    with its lineage cut, so later actions and lost executors never
    recompute it from the source."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job's outputs under the shared checkpoint folder.

    With ``fresh`` each call gets its own new folder, so runs never collide;
    without it the folder is stable, for outputs that a rerun replaces.
    """
    base = f"{checkpoint_root(spark)}/helioguard/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base
