"""Global row positions without pulling rows into one task.

``row_number()`` over a window without partitions moves every row to a
single task.  Instead the rows are range-partitioned and sorted by
``orderBy``, each row gets its partition id and its offset inside the
partition, and a table with one row per partition (its size is the number
of partitions, not the data) turns that into a global position.  The
sorted rows are checkpointed first so that the partition assignment the
positions rely on survives lost executors and re-evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def number_rows(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """``df`` with a 1-based ``name`` column following ``order``; ties keep an arbitrary order."""
    ensure_checkpoint_dir(df.sparkSession)
    ranked = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    per_part = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = per_part.select(
        "_pid", "_first", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset")
    )
    out = ranked.join(F.broadcast(offsets), on="_pid")
    pos = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")
    return out.withColumn(name, pos).drop("_pid", "_mid", "_first", "_offset")
