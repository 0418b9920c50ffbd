"""Reading the stored tables.

Every table is one parquet dataset under a base folder.  Readers only name
columns; projection and filters are left to Catalyst so they reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import expect_long_rows, table_path

# Tables with a whole sheet in every row.
SNAPSHOT_TABLES = ("schedule_values", "schedule_colors")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    if name in SNAPSHOT_TABLES:
        expect_long_rows(spark)
    return spark.read.parquet(table_path(base, name))
