"""Session helpers shared by the jobs and the tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans shuffles with
# runtime sizes, coalesces small partitions and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A sheet row whose JSON repeats a key keeps the last value instead of failing the job.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.ui.enabled": "false",
}


# Rows that a Parquet reader decodes at once where rows are long.
LONG_ROWS_AT_ONCE = 128


def expect_long_rows(spark: SparkSession) -> None:
    """Let the session's Parquet readers decode few rows at once.

    Spark's default of 4,096 rows takes gigabytes a task where a row holds 100 KB, as stored snapshots do.
    """
    name = "spark.sql.parquet.columnarReaderBatchSize"
    if int(spark.conf.get(name)) > LONG_ROWS_AT_ONCE:
        spark.conf.set(name, str(LONG_ROWS_AT_ONCE))


def local_session(app: str = "gridtrail", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the job defaults (tests and benchmarks)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``;
    it is only set here when a local session has none (development and tests).
    A cluster session without it is an error: every executor would write to its own disk.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir() if hasattr(spark.sparkContext, "getCheckpointDir") else None
    if not current:
        master = spark.conf.get("spark.master", "local")
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="gridtrail-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
        spark.sparkContext.setCheckpointDir(current)
    return current


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder, which is set first if need be."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")
