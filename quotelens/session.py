"""Session settings and the shared work folder."""

from __future__ import annotations

import functools
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Settings that suit the jobs in this package: adaptive execution re-plans
# joins and partition counts from runtime sizes and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "quotelens", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``, whose executors can import this package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


@functools.cache
def _package_archive() -> str:
    package = Path(__file__).parent
    return shutil.make_archive(f"{tempfile.mkdtemp(prefix='quotelens-')}/{package.name}", "zip", package.parent, package.name)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python functions import it."""
    spark.sparkContext.addPyFile(_package_archive())


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and tables written by jobs.

    It is the session's ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh temporary folder; on a cluster the setting must
    name storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="quotelens-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the work folder for one job run."""
    return f"{work_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"
