"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session settings the analyses are tuned for.  AQE re-plans joins and
#: coalesces shuffle partitions at run time; skew-join splitting protects the
#: hot keys the retail data carries (a house account, a best-selling sku).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Scan splits of this size keep one task's input well inside executor memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    # Streams keep one de-duplication entry per orderid; RocksDB keeps that
    # state on local disk of each executor instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def create_session(app_name: str = "shoplens", master: str | None = None,
                   conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide checkpoint folder of this session.

    Jobs write lineage-cutting checkpoints, stream checkpoints and result
    tables below it.  The folder comes from ``spark.checkpoint.dir`` (or an
    earlier ``setCheckpointDir``).  On a cluster the setting must be
    present: a machine-local folder would not be visible to other
    executors.  Only a ``local[...]`` session, where the driver is the only
    machine, gets a fresh temporary folder when the setting is absent.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        folder = tempfile.mkdtemp(prefix="shoplens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder below :func:`shared_dir` for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def run_output(spark: SparkSession, name: str) -> str:
    """A new folder for one run's ``name`` table below :func:`output_root`.

    Every run writes somewhere new, so no earlier result is ever replaced."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def output_root(spark: SparkSession) -> str:
    """Where table-writing jobs put their tables when no path is given.

    ``shoplens.output.dir`` wins when set; otherwise a run folder below the
    shared checkpoint folder is used.
    """
    explicit = spark.conf.get("shoplens.output.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return f"{shared_dir(spark)}/tables"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so plain-Python helpers can use the path."""
    return path[len("file:"):] if path.startswith("file:") else path


__all__ = ["DEFAULT_CONF", "create_session", "shared_dir", "job_dir",
           "output_root", "run_output", "local_path"]
