"""Tables maintained by key, in buckets of keys.

A batch is written as a new version that holds only the buckets its keys fall into; every other
bucket stays where it was last written.  The newest finished folder of each bucket makes up the
table, so an upsert reads and writes in proportion to the buckets it touches, and what readers
have open is never changed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import committed, folders

BUCKET = "bucket"
BUCKETS = 64


def newest_buckets(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder that holds the current rows of each bucket, from the names of folders alone."""
    newest = {}
    for version in folders(spark, table):
        path = os.path.join(table, version)
        if committed(spark, path):
            newest |= {name: os.path.join(path, name) for name in folders(spark, path) if name.startswith(BUCKET + "=")}
    return newest


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.option("mergeSchema", True).parquet(*paths)


def read_keyed(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of the table; columns that older buckets lack are null there."""
    held = newest_buckets(spark, table)
    if not held:
        raise FileNotFoundError(f"no finished version under {table}")
    return _read(spark, list(held.values()))


def upsert_keyed(spark: SparkSession, batch: DataFrame, key: str, table: str, version: str, buckets: int = BUCKETS) -> str:
    """Write ``table/version``: the buckets that ``batch`` touches, with its rows merged in by ``key``.

    Fields that the batch supplies win, others keep their values, new keys are added and none is deleted.
    Versions sort by name.  Of rows that repeat a key one counts; rows without a key must be left out.
    ``buckets`` counts only for a new table, as keys stay in their bucket.
    """
    held = newest_buckets(spark, table)
    if held:
        buckets = int(next(iter(held)).rsplit("of", 1)[1])
    # The number of buckets is part of their names: 17of64.
    bucket = F.concat(F.pmod(F.xxhash64(key), F.lit(buckets)), F.lit(f"of{buckets}"))
    new = batch.dropDuplicates([key])
    touched = {r[0] for r in batch.select(bucket).distinct().collect()}  # at most `buckets` names
    old = [path for name, path in held.items() if name.removeprefix(BUCKET + "=") in touched]
    if old:
        before = _read(spark, old)
        columns = list(dict.fromkeys(before.columns + new.columns))
        pick = lambda c: F.coalesce(*[F.col(f"{side}.`{c}`") for side, df in (("n", new), ("o", before)) if c in df.columns])
        merged = before.alias("o").join(new.alias("n"), on=key, how="full_outer")
        new = merged.select(key, *[pick(c).alias(c) for c in columns if c != key])
    out = os.path.join(table, version)
    # Rebalancing keeps a bucket's rows in few files and splits one that is too large for a task.
    new.withColumn(BUCKET, bucket).hint("rebalance", BUCKET).write.mode("errorifexists").partitionBy(BUCKET).parquet(out)
    return out
