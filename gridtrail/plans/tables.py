"""Maintained tables: incremental copies, typed items, code registry, master schedule.

Every writer appends or writes a new version; none rewrites the data it
reads.  Incremental loads read the target's largest ``created_at`` (an
aggregate over one column, pruned to that column at the scan) and filter
the source on it, so the filter reaches the source scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import typed
from ..operators.snapshots import _ts
from ..session import checkpointed
from ..sources.files import exists
from ..sources.keyed import upsert_keyed
from ..sources.tables import read_table
from .history import REPORT_AS_OF, _as_timestamp


def _newer_than_target(spark: SparkSession, source: DataFrame, target: str) -> DataFrame:
    if not exists(spark, target):
        return source
    top = spark.read.parquet(target).agg(F.max("created_at")).first()[0]
    return source if top is None else source.where(F.col("created_at") > F.lit(top))


def colors_incremental_copy(spark: SparkSession, base: str) -> DataFrame:
    """The copy after a first run over the whole colour history: every row as stored."""
    return read_table(spark, base, "schedule_colors").select("created_at", "manuf", "sheet_name", "content")


def append_colors_copy(spark: SparkSession, base: str, target: str) -> int:
    """Append colour snapshots newer than the copy holds; an absent copy loads everything."""
    new = _newer_than_target(spark, colors_incremental_copy(spark, base), target)
    new.write.mode("append").parquet(target)
    return spark.read.parquet(target).count()


def typed_items_incremental(spark: SparkSession, base: str) -> DataFrame:
    return _as_timestamp(typed.typed_items(read_table(spark, base, "schedule_values")), "created_at")


def append_typed_items(spark: SparkSession, base: str, target: str) -> None:
    """Append typed rows of snapshots newer than the target's newest; older late rows are dropped."""
    values = _newer_than_target(spark, read_table(spark, base, "schedule_values"), target)
    typed.typed_items(values).write.mode("append").parquet(target)


def _cutoff(as_of, days):
    return _ts(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")


def code_registry_upsert(spark: SparkSession, base: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return typed.code_entries(read_table(spark, base, "schedule_values"), _cutoff(as_of, 3)).drop("code_pos")


def master_schedule_upsert(spark: SparkSession, base: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return typed.master_rows(read_table(spark, base, "schedule_values"), read_table(spark, base, "portfolio"), _cutoff(as_of, 1))


def master_schema_columns(spark: SparkSession, base: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return typed.schema_columns(master_schedule_upsert(spark, base, as_of))


def upsert_version(spark: SparkSession, batch: DataFrame, key: str, registry: str, version: str) -> str:
    """Upsert ``batch`` into ``registry`` by ``key`` as a new version; ``read_keyed`` reads the registry.

    Rows with a null key are failing records: they are written to ``<registry>_rejected/version`` and skipped.
    """
    batch.where(F.col(key).isNull()).write.mode("errorifexists").parquet(os.path.join(registry.rstrip("/") + "_rejected", version))
    return upsert_keyed(spark, batch.where(F.col(key).isNotNull()), key, registry, version)


# Characters parquet does not allow in column names; they are written as %XX.
_NOT_IN_COLUMN_NAMES = " ,;{}()\n\t=%"


def column_name(field: str) -> str:
    """The master-table column of a sheet field: ``field_`` + the field, unsafe characters as %XX."""
    return "field_" + "".join(f"%{ord(ch):02X}" if ch in _NOT_IN_COLUMN_NAMES else ch for ch in field)


def upsert_master_schedule(spark: SparkSession, base: str, registry: str, version: str, as_of: str = REPORT_AS_OF) -> str:
    """Upsert the batch into a new master-schedule version, one text column per field.

    The field names of the batch come from ``master_schema_columns`` (one
    row per distinct field, bounded by the sheets' width); fields the
    master lacks become new text columns, and rows are upserted by
    ``upsert_key`` without deleting any.
    """
    master = checkpointed(master_schedule_upsert(spark, base, as_of))
    fields = [r["field"] for r in typed.schema_columns(master).select("field").collect()]
    flat = master.select(
        "upsert_key", "manuf_sheet", "row_no", "snapshot_date", "project_record_id",
        *[F.col("fields")[f].alias(column_name(f)) for f in sorted(fields)],
    )
    return upsert_version(spark, flat, "upsert_key", registry, version)


def upsert_code_registry(spark: SparkSession, base: str, registry: str, version: str, as_of: str = REPORT_AS_OF) -> str:
    """Upsert the batch of code entries into a new code-registry version by ``reg_key``."""
    return upsert_version(spark, code_registry_upsert(spark, base, as_of), "reg_key", registry, version)
