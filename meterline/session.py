"""Session settings and shared working folders.

Every job pins the session time zone to UTC, because trip times are
stored without a zone and epoch conversions must not depend on the
machine they run on.

Jobs that write intermediate tables put them in the shared folder the
cluster names in ``spark.checkpoint.dir``. A machine-local folder is
only used when the session runs in local mode and names none, as in
tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. When it is unset and the session
    runs in local mode, a fresh local folder is made and registered as the
    checkpoint folder; on a cluster an unset value is an error, since a
    machine-local folder would not be visible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; jobs need a shared folder for "
            "checkpoints and intermediate tables"
        )
    root = tempfile.mkdtemp(prefix="meterline-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared root for one run."""
    return f"{shared_root(spark)}/meterline/{name}-{uuid.uuid4().hex[:12]}"


def prepare(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: UTC, adaptive execution, skew splits."""
    use_utc(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark
