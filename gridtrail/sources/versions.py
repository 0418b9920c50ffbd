"""Published outputs as append-only versions.

A report that "replaces" its previous contents is written as a new folder
``<path>/version=<utc time>-<random>`` and readers take the newest one.
Nothing already written is deleted or rewritten: earlier versions stay
until an operator's retention policy removes them, and a reader that is
part-way through an older version is never disturbed.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import committed, folders

PREFIX = "version="


def new_version_path(path: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(path, f"{PREFIX}{stamp}-{uuid.uuid4().hex[:8]}")


def write_version(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None, **options) -> str:
    """Write ``df`` as the newest version under ``path``; returns the version folder."""
    out = new_version_path(path)
    w = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(out)
    return out


def versions(spark: SparkSession, path: str) -> list[str]:
    """Finished versions under ``path``, oldest first; one that failed or is still being written isn't listed."""
    found = (os.path.join(path, v) for v in folders(spark, path) if v.startswith(PREFIX))
    return [v for v in found if committed(spark, v)]


def latest_version(spark: SparkSession, path: str) -> str | None:
    found = versions(spark, path)
    return found[-1] if found else None


def read_latest(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The newest version under ``path``."""
    v = latest_version(spark, path)
    if v is None:
        raise FileNotFoundError(f"no version under {path}")
    return spark.read.format(fmt).options(**options).load(v)


def read_latest_per(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Rows of the newest version that holds each value of the partition column ``key``.

    Versions written with ``partition_by=[key]`` replace only the ``key``
    values they contain; the others keep their last published rows.
    """
    allv = spark.read.option("basePath", path).parquet(*versions(spark, path))
    newest = allv.select(key, "version").distinct().groupBy(key).agg(F.max("version").alias("version"))
    return allv.join(newest, on=[key, "version"], how="left_semi").drop("version")
