"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..session import ensure_checkpoint_dir


def shared_path(spark: SparkSession, name: str) -> str:
    """A path under ``spark.checkpoint.dir`` that no other run uses."""
    return posixpath.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


#: Whether Spark removes a query's shuffle files when it ends, not only once the driver has collected its garbage.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries written in this block leave no shuffle files behind."""
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)


#: Paths written by ``stored`` in each open ``temporary_tables`` block, innermost last.
_temporary: list[list[str]] = []


def stored(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """``df`` written as Parquet and read again: later steps reuse it, and a lost executor costs no recomputation.

    Inside ``temporary_tables`` the table is removed at the end of the block; with ``keep`` it outlives that block.
    """
    path = shared_path(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    blocks = _temporary[:-1] if keep else _temporary
    if blocks:
        blocks[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that ``stored`` writes in this block when it ends; results that read them must be kept."""
    _temporary.append([])
    try:
        yield
    finally:
        for path in _temporary.pop():
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
