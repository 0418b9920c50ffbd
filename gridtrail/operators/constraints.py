"""Key constraints declared on the side tables, checked as aggregates.

For each declared column: how many distinct non-null values occur in more
than one row, and how many rows hold null.  Each check is a grouped count
with map-side combine, so a value repeated in a third of the rows is
summed per task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (table, column) pairs whose values must be unique and present.
DECLARED_KEYS = [
    ("portfolio", "record_id"),
    ("portfolio", "project_no"),
    ("submissions", "id"),
    ("usage_requests", "request_id"),
    ("registry_copies", "valve_id"),
    ("project_folders", "name"),
]


def column_check(df: DataFrame, table: str, column: str) -> DataFrame:
    counts = df.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.count(F.when(F.col("v").isNotNull() & (F.col("n") > 1), 1)).alias("duplicated_values"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_rows"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "duplicated_values", "null_rows")


def key_constraint_check(tables: dict[str, DataFrame], declared=DECLARED_KEYS) -> DataFrame:
    checks = [column_check(tables[t], t, c) for t, c in declared]
    return reduce(DataFrame.unionByName, checks)
