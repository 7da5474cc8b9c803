"""Session helpers and shared work folders.

Jobs that stage data (upserts, archives, landing logs) write into a folder under
the cluster's shared ``spark.checkpoint.dir``. The setting is read from the
session; a private temporary folder is only created when it is unset, which is
the case for local runs and tests.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "strata", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The session time zone is UTC because every landed timestamp is UTC.
    Adaptive query execution stays on so that shuffle partition counts and
    skewed joins are re-planned at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``.

    When the setting is missing a fresh temporary folder is registered as the
    checkpoint directory, so later calls and ``DataFrame.checkpoint`` agree.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not re.match(r"local(\[|$)", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="strata-"))
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unique path for one run's table or staging data."""
    return f"{shared_root(spark)}/strata/{label}-{uuid.uuid4().hex[:12]}"


def discard(spark: SparkSession, path: str) -> None:
    """Delete staging data that the caller wrote under a path from ``work_path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
