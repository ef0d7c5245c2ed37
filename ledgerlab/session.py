"""Spark session settings and the shared working folder of the jobs."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution for skew and partition
# coalescing, UTC so that month buckets do not move with the session zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "ledgerlab", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return (or create) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, extracts, models and lineage checkpoints below
    it, so on a cluster it must be a shared file system.  The configured value
    is used (not the per-context subfolder Spark adds for RDD checkpoints), so
    a later session finds what an earlier one stored.  When nothing is
    configured in local mode a fresh temporary folder is made and registered;
    on a cluster that is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="ledgerlab-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def reliable_checkpoint(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Later stages read the written files, so a lost executor never recomputes
    (and possibly re-splits) what came before.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession) -> str:
    """Root folder of the tables the jobs write."""
    return checkpoint_dir(spark) + "/ledgerlab"


def run_token() -> str:
    """A sortable, unique name for one run's output folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
