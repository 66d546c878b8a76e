"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Size of rows in memory against that of their Parquet files.
FILE_COMPRESSION = 30.0


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "sprayguard") -> SparkSession:
    """A local session with the settings the jobs are tuned for (UI off, AQE on, UTC)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def expect_compressed_files(spark: SparkSession) -> None:
    """Let joins be planned by what tables take in memory, unless the session has a factor of its own.

    Spark broadcasts a table whose files are small. The logs, listings and intermediate tables take
    up to thirty times their files' size in memory, all of which would pass through the driver.
    """
    factor = "spark.sql.sources.fileCompressionFactor"
    if float(spark.conf.get(factor)) == 1.0:
        spark.conf.set(factor, str(FILE_COMPRESSION))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh temporary folder of its own; on a cluster a missing setting is an
    error, because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    current = sc._jsc.sc().getCheckpointDir()
    if not root and current.isDefined():
        root = current.get()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="sprayguard-")
    if not current.isDefined():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
