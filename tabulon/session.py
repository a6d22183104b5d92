"""Session and scratch-space helpers shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None, app: str = "tabulon", partitions: int | None = None, driver_memory: str | None = None
) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces small shuffles at run time; the
    session time zone is pinned to UTC so timestamps read the same everywhere.  The
    number of shuffle partitions is the cluster's own unless ``partitions`` is given.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and checkpoints.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without that
    setting gets a fresh folder of its own, which is then registered as the
    session's checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="tabulon-")
    spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder, for one job's output."""
    base = shared_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/"):
        os.makedirs(os.path.dirname(path), exist_ok=True)
    return path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a Parquet table in the shared folder: kept like a checkpoint, but packed far smaller."""
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def free_shuffles_early(spark: SparkSession) -> None:
    """From now on, Spark deletes the shuffle files of a query when the query ends.

    Otherwise they stay until the driver collects garbage, and jobs of many steps fill the disks
    with data that nothing reads again.
    """
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark application).

    Arrow-batch stages (``mapInPandas``, ``applyInPandas``, pandas UDFs) pickle
    references to functions of this package; workers must be able to import it.
    The package is zipped once and distributed with ``addPyFile``, the same way
    ``--py-files`` ships it at submit time.
    """
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tabulon-pkg-")
    archive = os.path.join(out_dir, "tabulon.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def training_layout(df: DataFrame) -> DataFrame:
    """At most one partition per task slot, for iterative learners.

    MLlib learners make one pass (and one task per partition) per iteration; a
    table left with many tiny shuffle partitions turns every iteration into
    hundreds of near-empty tasks.  Coalescing needs no shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(1, slots))
