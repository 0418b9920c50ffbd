"""What a folder holds, asked of the store that Spark writes to (local, HDFS, object store)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def exists(spark: SparkSession, path: str) -> bool:
    store, folder = _open(spark, path)
    return store.exists(folder)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished: Spark leaves a marker then."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none if it doesn't exist."""
    store, folder = _open(spark, path)
    return sorted(s.getPath().getName() for s in store.listStatus(folder) if s.isDirectory()) if store.exists(folder) else []
