"""Session helpers: the shared folder for written tables and checkpoints.

Jobs that must persist a table (a journal, a quarantine, a bar store) write it
under the folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach. Only a local-mode session without that setting gets a
fresh scratch folder, so tests and laptops work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``).

    In local mode without the setting a scratch folder is created and set as
    the checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    scratch = tempfile.mkdtemp(prefix="barlab-")
    sc.setCheckpointDir(scratch)
    return scratch


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a named table in the shared folder."""
    return f"{shared_dir(spark)}/barlab-tables/{name}"


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location for one run's files."""
    return f"{shared_dir(spark)}/barlab-runs/{name}-{uuid.uuid4().hex[:12]}"


#: The latest run of every table that this process wrote, by its folder.
_written: dict[str, str] = {}


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the latest run of the named table and read it back.

    Each run has a folder of its own, so results returned by earlier runs stay
    readable; the session's view ``name`` shows the latest, and ``latest_table``
    finds it from any session. A run that this session replaces is deleted when
    the session ends. Reading the written files back cuts the lineage, so later
    steps and a lost executor never recompute the job that produced it.
    """
    spark, folder = df.sparkSession, table_path(df.sparkSession, name)
    path = f"{folder}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if folder in _written:
        delete_at_exit(spark, _written[folder])
    _written[folder] = path
    written = spark.read.parquet(path)
    written.createOrReplaceTempView(name)
    return written


def latest_table(spark: SparkSession, name: str) -> DataFrame:
    """The latest complete run of the named table, whichever session wrote it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(table_path(spark, name))
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = [r.getPath() for r in fs.listStatus(folder)] if fs.exists(folder) else []
    for run in sorted(runs, key=lambda r: r.getName(), reverse=True):
        if run.getName().startswith("run-") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(run, "_SUCCESS")):
            return spark.read.parquet(run.toString())
    raise LookupError(f"no run of table {name!r} under {folder}")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet to a fresh folder under the shared folder and read it back.

    Used where one input feeds several branches of a plan whose column
    pruning differs, which would otherwise recompute it per branch. The
    written files cut the lineage - a lost executor re-reads them instead of
    recomputing - and later branches read only the columns they need.
    """
    spark = df.sparkSession
    path = run_path(spark, name)
    df.write.parquet(path)
    delete_at_exit(spark, path)
    return spark.read.parquet(path)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Delete a folder that this session wrote once the session's JVM ends and no returned result can need it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)


def files_state(spark: SparkSession, paths: list[str]) -> list[str]:
    """Path, length and time of change of every file under ``paths``: differs once any of them is rewritten."""
    found = []
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return sorted(found)
