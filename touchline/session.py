"""Session helpers: a local session for development and the shared work folder for job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "touchline") -> SparkSession:
    """A local session tuned for the small development tables (UI off, AQE on, UTC)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Jobs write their tables there so that lineage is cut by a durable table rather than by
    executor-local storage.  On a local master with no setting, a fresh folder under the system
    temporary directory is taken and registered; on a cluster the setting is required.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
        path = context.getCheckpointDir()
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused output folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/touchline-runs/{job}-{uuid.uuid4().hex[:12]}"


def stored_rows(rows: DataFrame, job: str) -> DataFrame:
    """The rows written once to the shared folder and read from there.

    Whatever is built on them, joins with themselves included, reads the stored table and never repeats the work behind it.
    """
    path = new_run_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be handed to Python file functions."""
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_local_dir(path: str) -> None:
    """Create a folder on the local file system when ``path`` is local (used for small files)."""
    p = local_path(path)
    if "://" not in p:
        os.makedirs(p, exist_ok=True)


def ship_package(spark: SparkSession) -> None:
    """Make the ``touchline`` package importable in executor Python workers (once per session).

    Jobs that run Python inside tasks (``mapInPandas``) need the package on every executor; it is
    zipped on the driver and distributed with ``addPyFile``, as for any local package.
    """
    if spark.conf.get("touchline.package.shipped", "false") == "true":
        return
    root = os.path.dirname(os.path.abspath(__file__))
    fd, path = tempfile.mkstemp(prefix="touchline-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.join("touchline", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(path)
    spark.conf.set("touchline.package.shipped", "true")
