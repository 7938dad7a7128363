"""Session helpers: a local session for tools and tests, and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

APP_NAME = "marquee"


def local_session(cores: str | int = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UI off, UTC)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(APP_NAME)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = (builder.config("spark.checkpoint.dir", checkpoint_dir)
                   .config("spark.sql.warehouse.dir", f"{checkpoint_dir.rstrip('/')}/warehouse"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs that persist intermediate state (history partitions, stream
    checkpoints, exported files) write below it unless given an explicit path.
    A local session without the setting gets a fresh folder of its own; any
    other session must name one, since every executor has to reach it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix=f"{APP_NAME}-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a shared folder for job state")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/{APP_NAME}/{job}/{uuid.uuid4().hex}"


def state_dir(spark: SparkSession, job: str) -> str:
    """The lasting folder of ``job`` below the shared folder, the same for every run."""
    return f"{shared_dir(spark)}/{APP_NAME}/{job}/state"


def source_state_dir(spark: SparkSession, job: str, root: str) -> str:
    """The lasting folder of ``job`` for the landed tables below ``root``."""
    return f"{state_dir(spark, job)}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def shared_folder(spark: SparkSession, path: str) -> str:
    """Make a folder for files that tasks write themselves; returns its full address."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(folder)
    return str(store.makeQualified(folder).toUri())
