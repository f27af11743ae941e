"""Session helpers: where jobs keep files that must outlive a task."""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs write models, staged tables and stream state below it, so every
    executor (and a restarted driver) sees the same files.  The setting is
    read from the session and never invented here.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def store_tables(spark: SparkSession, job: str, **tables: DataFrame) -> str:
    """Write the tables that a job makes besides its result below a fresh folder, and return that."""
    folder = run_folder(spark, job)
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    return folder


def keyed_folder(spark: SparkSession, name: str, key: str) -> str:
    """A folder below the shared root fixed by ``key``: re-running a job on the same input reuses it."""
    # A session's checkpoints go to a new folder below the configured one; keyed folders lie beside it.
    checkpoints = spark.sparkContext.getCheckpointDir()
    root = posixpath.dirname(checkpoints.rstrip("/")) if checkpoints else shared_root(spark)
    digest = hashlib.md5(key.encode("utf-8")).hexdigest()[:12]
    return f"{root}/tessera/{name}-{digest}"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of every query inside the block as soon as it ends.

    For jobs that store one step's result before the next one reads it: their
    disks then hold the files of one step, not those of all.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder below the shared root that is removed when the block ends, for tables that only one job needs."""
    folder = run_folder(spark, name)
    try:
        yield folder
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)
