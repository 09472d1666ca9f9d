"""What jobs of this package need from the cluster: shared tables and importable workers."""

from __future__ import annotations

import functools
import os
import tempfile
import zipfile
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

import gateflow
from gateflow.session import fresh_dir

_ARCHIVE = "gateflow-workers.zip"
_RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders that `save` wrote for the `tidy` function that is running.
_passing: ContextVar[list[str] | None] = ContextVar("_passing", default=None)


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this library, also where it isn't installed."""
    sc = spark.sparkContext
    if any(str(f).endswith(_ARCHIVE) for f in sc.listFiles):
        return
    root = os.path.dirname(os.path.abspath(gateflow.__file__))
    path = os.path.join(tempfile.mkdtemp(prefix="gateflow-ship-"), _ARCHIVE)
    with zipfile.ZipFile(path, "w") as archive:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(path)


def save(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    The plan behind it is cut: a lost executor costs a read, not a recomputation.
    Its shuffle files go as soon as the table is written; otherwise they would
    fill the disks until the driver happens to collect its garbage.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    before = spark.conf.get(_RELEASE, None)
    spark.conf.set(_RELEASE, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(_RELEASE) if before is None else spark.conf.set(_RELEASE, before)
    return spark.read.schema(df.schema).parquet(path)


def tidy(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let `job` save the table that it returns, and remove those that it saved on the way."""

    @functools.wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        passed: list[str] = []
        outer = _passing.set(passed)
        try:
            try:
                result = job(*args, **kwargs)
            finally:
                _passing.reset(outer)
            return save(result, job.__name__.strip("_"))
        finally:
            _remove(passed)

    return run


def _remove(folders: list[str]) -> None:
    """Remove folders that `save` made in this run."""
    sc = SparkSession.active().sparkContext
    for folder in folders:
        path = sc._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
