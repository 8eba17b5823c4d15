"""Session settings and the shared working folder.

``build_session`` is for command-line runs and tests.  Library operators never
create a session: they use whatever session their input DataFrames belong to.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark import SparkContext
from pyspark.sql import SparkSession

# Settings the pipeline is tuned for.  Feed times are wall-clock text, so the
# session zone must be UTC for instants and wall-clock values to agree.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_shipped: set[str] = set()


def build_session(master: str = "local[*]", app_name: str = "civicflow",
                  shuffle_partitions: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def session_timezone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Published tables, run state and lineage cuts go below it.  When the setting
    is absent on a local master (local runs and tests) a fresh private folder
    is created and registered as the checkpoint folder, so later calls agree.
    On a cluster a folder on the driver's disk would be invisible to the
    executors, so the setting is required there.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder on storage shared by the cluster")
        configured = tempfile.mkdtemp(prefix="civicflow-")
        spark.sparkContext.setCheckpointDir(configured)
        spark.conf.set("spark.checkpoint.dir", configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name below the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts]) if "://" in base else os.path.join(base, *parts)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor (once per context)."""
    context: SparkContext = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="civicflow-package-")
    archive = shutil.make_archive(os.path.join(folder, "civicflow_package"), "zip",
                                  os.path.dirname(package), os.path.basename(package))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)
