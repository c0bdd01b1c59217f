"""Session settings and the shared working folder.

Every job sets the session time zone to UTC: stored timestamps are UTC
instants and all bucketing (10 s, hours, days) is done on UTC wall time.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "marketlake", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured for these jobs (AQE on, UTC, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs depend on, whoever built the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged writes and job tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    must be on shared storage; without the setting this is an error there. A
    local run then gets a private temporary folder.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"Set {_CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="marketlake-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the working root for one run of one job."""
    path = f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (pandas UDFs).

    Once per Spark context, the package is zipped on the driver and handed to
    ``addPyFile``, which copies it to every executor.
    """
    sc = spark.sparkContext
    if getattr(sc, "_marketlake_shipped", False):
        return
    source = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="marketlake-"), "marketlake"), "zip",
                                  root_dir=source, base_dir="marketlake")
    sc.addPyFile(archive)
    sc._marketlake_shipped = True
