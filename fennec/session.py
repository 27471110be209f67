"""Session helpers: a tuned session for command-line runs, and the shared work folder.

Library functions never change session settings behind the caller's back. The one
setting they read is the checkpoint folder (``spark.checkpoint.dir``), which a
cluster points at shared storage; jobs that write intermediate tables, stream
checkpoints or query outputs put them in a fresh sub-folder there.
"""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "fennec", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Session for command-line runs: UTC clock, AQE with skew handling, Arrow on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder. When neither
    is set, a session on one machine gets a folder of its own; on a cluster this raises,
    since a machine-local folder would break there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fennec-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder on shared storage.")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, run-unique folder under the checkpoint root for one job run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/fennec/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of an already running session.

    Zips the package once per application and adds it with ``addPyFile`` (the
    programmatic form of ``--py-files``); Spark distributes the file to executors.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="fennec-pkg-")
    archive = os.path.join(out_dir, "fennec.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("fennec", os.path.relpath(full, package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def prepare(spark: SparkSession) -> None:
    """Settings every query entry point relies on.

    Queries define dates and hours in UTC, so the session clock is set to UTC, and JSON
    payloads may repeat keys. Rows go to Python workers in batches of a few megabytes,
    however long their texts are. In local mode the package is also shipped to the Python workers; on a cluster it
    is installed on the executors (or passed with ``--py-files``).
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # JSON objects with a repeated key are valid; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    if spark.sparkContext.master.startswith("local"):
        ship_package(spark)


def query(fn):
    """Mark a query entry point ``fn(spark, data_dir, **params)``: prepares the session first."""
    import functools

    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str, *args, **kwargs):
        prepare(spark)
        return fn(spark, data_dir, *args, **kwargs)
    return run
