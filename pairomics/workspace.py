"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="pairomics-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark)}/pairomics-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and return a DataFrame that reads it back.

    This truncates the lineage, and the result survives executor loss. The Parquet files also give
    downstream joins accurate size statistics, so Spark only broadcasts the result if it is small.
    """
    return _write_and_reload(df, _new_stage_path(df.sparkSession))


def run_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, materializing each result as the input to the next.

    A step's intermediate tables are deleted when it finishes, and its result once the next result
    is written, so at most two results are stored at a time. The input ``df`` is never deleted.
    """
    spark, previous_path = df.sparkSession, None
    for step in steps:
        stage_path = _new_stage_path(spark)
        with temporary_tables(spark):
            df = _write_and_reload(step(df), stage_path)
        if previous_path:
            remove_scratch_folder(spark, previous_path)
        previous_path = stage_path
    return df


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Scope materialized tables to a new scratch directory that is deleted on exit.

    DataFrames built inside the context must not be used after it exits. Written results and tables
    belonging to other scopes or threads are unaffected.
    """
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        remove_scratch_folder(spark, scope_dir)


def remove_scratch_folder(spark: SparkSession, scratch_dir: str) -> None:
    """Recursively delete a directory. Only use this on one the caller created in the current run."""
    file_system, path = _get_fs_and_path(spark, scratch_dir)
    file_system.delete(path, True)


def list_folder(spark: SparkSession, location: str) -> list[str]:
    """List the names in a directory on any Spark-readable file system. For a file, list its name."""
    file_system, path = _get_fs_and_path(spark, location)
    if not file_system.exists(path):
        return []
    jvm = spark._jvm
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(file_system.listStatus(path))
    # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
    listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return [line.rpartition("/")[2] for line in listing.splitlines()]


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Qualify a location with the scheme and host Spark would resolve, for use outside the JVM."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def estimate_scan_tasks(df: DataFrame) -> int:
    """Estimate the number of non-empty scan tasks for ``df``: one per input file or full split."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size())
    )
    max_partition_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return max(len(df._jdf.inputFiles()), total_bytes // max_partition_bytes)


def _new_stage_path(spark: SparkSession) -> str:
    scope_dir = _scope_folder.get()
    return (
        f"{scope_dir}/stage-{uuid.uuid4().hex}"
        if scope_dir
        else new_scratch_path(spark, "stage")
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
