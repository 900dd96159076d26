"""Session helpers: the shared work folder and a local session for tests."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_work_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), if set.

    Jobs that cut lineage, stage output or keep streaming checkpoints put
    their files below it, because it is reachable from every executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    return None


def ensure_work_dir(spark: SparkSession) -> str:
    """The shared work folder; a local-mode session without one gets a
    fresh temporary folder (a cluster must name a shared folder)."""
    root = shared_work_dir(spark)
    if root is not None:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="langmood-")
    spark.sparkContext.setCheckpointDir(root)
    return shared_work_dir(spark) or root


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared work folder for one run of one job."""
    return f"{ensure_work_dir(spark)}/langmood/{purpose}/{uuid.uuid4().hex}"


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package, also where only the driver has it."""
    context, folder = spark.sparkContext, os.path.dirname(os.path.abspath(__file__))
    if getattr(context, "_langmood_shared", False) or not os.path.isdir(folder):
        return
    parent, name = os.path.split(folder)
    archive = os.path.join(tempfile.mkdtemp(prefix="run-"), name)
    context.addPyFile(shutil.make_archive(archive, "zip", parent, name))
    context._langmood_shared = True


def local_session(app_name: str = "langmood", partitions: int = 8) -> SparkSession:
    """A local session configured like the tests run (UI off, AQE on)."""
    return (
        SparkSession.builder.master("local[*]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
