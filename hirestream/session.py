"""Spark session settings the library relies on.

Times are UTC instants, months are UTC calendar months and the daily runs
are keyed by their UTC start time, so every job runs with the session time
zone set to UTC.  Adaptive execution stays on so that skewed employers (one
can own a large share of all captures) get their shuffle partitions split at
run time.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "hirestream",
                  shuffle_partitions: int | None = None, conf: dict | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``driver_memory`` matters for local sessions, where the driver JVM runs
    every task; it only applies when this call starts the JVM.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if driver_memory:
        settings["spark.driver.memory"] = driver_memory
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Make the session time zone UTC (months and run dates are UTC)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, stream state and job outputs.

    On a cluster this is ``spark.checkpoint.dir`` as the cluster sets it.
    A local session without the setting gets a fresh local folder; a cluster
    without it is an error, because executors cannot see each other's disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="hirestream-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """Where a job writes an output: ``<folder>/<name>``, or a fresh folder under the shared one if none is given."""
    if folder:
        return f"{folder.rstrip('/')}/{name}"
    return f"{shared_dir(spark)}/hirestream-work/{name}/{uuid.uuid4().hex}"


def stored(rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """The rows, written once (see ``work_dir``) and read from there.

    For results that several outputs need: none of them repeats the work, a
    lost executor costs no more than a read, and joins see the real size.
    """
    path = work_dir(rows.sparkSession, name, folder)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
