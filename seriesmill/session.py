"""Spark session settings and shared storage locations.

Every job in this package runs on a plain SparkSession. The settings below are
the ones the jobs rely on: UTC session time (all timestamps are UTC and dates
are derived from them), ANSI casts (bad casts raise, so parsing uses ``try_*``
functions explicitly) and adaptive query execution (coalesces the small
shuffles of per-series work and splits skewed partitions of the landing table).
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "seriesmill",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a local-mode session without one gets a fresh folder of its own; on a
    cluster a missing setting is an error, because a machine-local folder is
    not visible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="seriesmill-")
        spark.conf.set("spark.checkpoint.dir", root)
    sc_dir = spark.sparkContext.getCheckpointDir()
    if not sc_dir:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique id for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def work_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A new folder under the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}/{run_id or new_run_id()}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return the table read back.

    This cuts the lineage like a checkpoint, computes the plan once (a
    checkpoint of an uncached plan computes it twice), and later scans read
    columnar files with column pruning and filter pushdown. Every call gets a
    new folder, so a rerun never overwrites what another plan is reading.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, 'materialized')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
