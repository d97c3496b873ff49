"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import NO_SUCCESS_MARKER_OPTIONS, Location

# Move output files into place at task commit, instead of in a single-threaded job commit. This is
# safe here: a retried task writes the same file name, and a failed write is never read.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
# Parquet files can only be split at row group boundaries.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(8 * 1024 * 1024)}

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH in local mode, so it imports from any directory.

    On a cluster, install the package or ship it with ``--py-files``.
    """
    package_root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    python_paths = list(
        filter(None, environment.get("PYTHONPATH", "").split(os.pathsep))
    )
    if is_single_process(spark) and package_root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, package_root])


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """An unused location under ``spark.checkpoint.dir``, in a folder of this application's own."""
    app_dir = f"tillhouse-{spark.sparkContext.applicationId}"
    return (
        Location(spark, _get_checkpoint_dir(spark))
        / app_dir
        / f"{prefix}-{uuid.uuid4().hex}"
    )


def folder_or_scratch(spark: SparkSession, path: str | None, prefix: str) -> Location:
    return Location(spark, path) if path else scratch_folder(spark, prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that `materialize` created inside the block."""
    scope_dir = scratch_folder(spark, "steps")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.file_system.delete(scope_dir.hadoop_path, True)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to a scratch table with the given Parquet options and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer size
    statistics for later joins. The table is deleted when its `scratch_scope` exits or, outside a
    scope, when the application ends.
    """
    spark, scope_dir = rows.sparkSession, _scope.get()
    table_dir = (
        scope_dir / uuid.uuid4().hex if scope_dir else scratch_folder(spark, "step")
    )
    writer = rows.write.options(
        **NO_SUCCESS_MARKER_OPTIONS, **_COMMITTER_V2_OPTIONS, **_SMALL_ROW_GROUP_OPTIONS
    )
    writer.options(**options).parquet(str(table_dir))
    if not scope_dir:
        table_dir.file_system.deleteOnExit(table_dir.hadoop_path)
    return spark.read.schema(rows.schema).parquet(str(table_dir))
