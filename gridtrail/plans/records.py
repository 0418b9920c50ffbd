"""Record history and working-table loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

ARCHIVED_AT = "2026-02-13 15:00:00"
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "true"}


def _archived(df: DataFrame, table: str, id_col: str, at) -> DataFrame:
    others = [c for c in df.columns if c != id_col]
    return df.select(
        F.lit(at).cast("timestamp").alias("archived_at"), F.lit(table).alias("table_name"), F.col(id_col).alias("id"),
        F.to_json(F.struct(*others), JSON_OPTIONS).alias("content"),
    )


def record_archive(spark: SparkSession, base: str, archived_at: str = ARCHIVED_AT) -> DataFrame:
    """A timestamped full copy of the project and document records, one JSON document per record."""
    at = dt.datetime.fromisoformat(archived_at)
    return _archived(read_table(spark, base, "portfolio"), "portfolio", "record_id", at).unionByName(
        _archived(read_table(spark, base, "submissions"), "submissions", "id", at)
    )


def append_record_archive(spark: SparkSession, base: str, archive: str, archived_at: str | None = None) -> None:
    """Append today's copy; earlier copies are never rewritten."""
    at = archived_at or dt.datetime.now().replace(microsecond=0).isoformat(sep=" ")
    record_archive(spark, base, at).write.mode("append").partitionBy("table_name").parquet(archive)


# Local headers of the contract table and the English column each loads into.
WORKING_HEADERS = {
    "o_orderkey": "project",
    "o_orderpriority": "priority",
    "c_name": "customer_and_supervisor",
    "c_mktsegment": "customer_for_res",
    "o_orderstatus": "project_type",
    "c_nationkey": "delivery_object",
    "o_custkey": "general_agreement_number",
    "o_orderdate": "delivery_time",
    "o_totalprice": "price_nds",
    "c_acctbal": "price_no_nds",
}
# The working table's columns in order.
WORKING_COLUMNS = [
    "project", "priority", "customer_and_supervisor", "customer_for_res", "project_type", "subject_of_the_agreement",
    "delivery_object", "general_agreement_number", "delivery_time", "qa", "basis", "price_nds", "key_event",
    "curators_res", "from_exe", "lot", "price_no_nds",
]
LOADED_AT = "2026-02-13 15:00:00"


class UnknownHeaderError(ValueError):
    pass


def contract_source(spark: SparkSession, base: str) -> DataFrame:
    """Stand-in contract table: orders with their customer, every value as text."""
    o = read_table(spark, base, "orders")
    c = read_table(spark, base, "customer")
    j = o.join(c, o.o_custkey == c.c_custkey, "left").drop("c_custkey")
    out = []
    for f in j.schema.fields:
        t = f.dataType.typeName()
        if t == "double":
            out.append(F.col(f.name).cast("decimal(38,2)").cast("string").alias(f.name))
        elif t in ("timestamp", "timestamp_ntz", "date"):
            out.append(F.date_format(f.name, "yyyy-MM-dd").alias(f.name))
        else:
            out.append(F.col(f.name).cast("string").alias(f.name))
    return j.select(*out)


def load_working_table(source: DataFrame, loaded_at, headers=WORKING_HEADERS) -> DataFrame:
    unknown = [c for c in source.columns if c not in headers]
    if unknown:
        raise UnknownHeaderError(f"unknown headers: {unknown}")
    renamed = source.select(*[F.col(c).alias(headers[c]) for c in source.columns])
    return renamed.select(
        *[F.col(c) if c in renamed.columns else F.lit(None).cast("string").alias(c) for c in WORKING_COLUMNS],
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
    )


def working_table_load(spark: SparkSession, base: str, loaded_at: str = LOADED_AT) -> DataFrame:
    return load_working_table(contract_source(spark, base), dt.datetime.fromisoformat(loaded_at))


def append_working_table(spark: SparkSession, base: str, target: str) -> None:
    """Append one load; an unknown header raises before anything is written."""
    load_working_table(contract_source(spark, base), dt.datetime.now()).write.mode("append").parquet(target)
