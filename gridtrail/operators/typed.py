"""Typed item rows and the equipment-code registry entries.

Both start from the parsed rows of snapshots and stay row-local: typing is
a projection, and code entries are an ``explode`` of the row's code list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.snapshots import SNAPSHOT_KEY
from .quality import failed_rules, latest_keys, restrict_to, rows_of


def _int_before_dot(v: Column) -> Column:
    head = F.substring_index(v, ".", 1)
    return F.coalesce(F.when(head.rlike(r"^[0-9]+\z"), head.try_cast("int")), F.lit(0))


def typed_items(values: DataFrame) -> DataFrame:
    rows = rows_of(values).where(F.size(failed_rules(F.col("vals"))) == 0)
    v = F.col("vals")
    return rows.select(
        "created_at", "manuf", "sheet_name", "row_no",
        v["po_no"].alias("po_no"), F.substring_index(v["po_no"], "-", 1).alias("project_no"),
        v["lot"].try_cast("int").alias("lot"), v["po_item"].alias("po_item"), v["size"].try_cast("int").alias("size"),
        v["kks"].alias("kks"), _int_before_dot(v["qty_of_valves"]).alias("qty_of_valves"),
        _int_before_dot(v["qty_of_pumps"]).alias("qty_of_pumps"), F.lower(v["priority"]).alias("priority"),
        F.lower(v["status"]).alias("status"),
    )


def _latest_rows_after(values: DataFrame, cutoff: Column) -> DataFrame:
    return rows_of(restrict_to(values, latest_keys(values, newer_than=cutoff)))


def _reg_key(manuf, sheet, item, code) -> Column:
    return F.concat_ws("_", *[F.coalesce(c, F.lit("")) for c in (manuf, sheet, item, code)])


def code_entries(values: DataFrame, cutoff: Column) -> DataFrame:
    rows = _latest_rows_after(values, cutoff)
    kks = F.col("vals")["kks"]
    r = rows.where(kks.isNotNull() & (kks != "")).select(
        *SNAPSHOT_KEY, "row_no", F.regexp_replace(F.col("vals")["po_item"], ",", ".").alias("po_item"),
        F.posexplode(F.split(kks, "\n")).alias("code_pos", "code"),
    )
    return r.select(
        _reg_key(F.col("manuf"), F.col("sheet_name"), F.col("po_item"), F.col("code")).alias("reg_key"),
        "manuf", "sheet_name", "row_no", "po_item", "code", F.to_date("created_at").alias("snapshot_date"), "code_pos",
    )


def master_rows(values: DataFrame, portfolio: DataFrame, cutoff: Column) -> DataFrame:
    """Coded rows of recent latest snapshots with their registry keys and project record."""
    rows = _latest_rows_after(values, cutoff)
    kks = F.col("vals")["kks"]
    item = F.regexp_replace(F.col("vals")["po_item"], ",", ".")
    r = rows.where(kks.isNotNull() & (kks != "")).select(
        F.concat("manuf", F.lit("_"), "sheet_name").alias("manuf_sheet"), "row_no",
        F.to_date("created_at").alias("snapshot_date"),
        F.transform(F.split(kks, "\n"), lambda c: _reg_key(F.col("manuf"), F.col("sheet_name"), item, c)).alias("codes"),
        F.col("vals").alias("fields"),
    )
    links = portfolio.select("record_id", F.explode("manuf_sheets").alias("manuf_sheet")).groupBy("manuf_sheet").agg(
        F.min("record_id").alias("project_record_id")
    )
    j = r.join(links, on="manuf_sheet", how="left")
    return j.select(
        F.array_join("codes", ", ").alias("upsert_key"), "manuf_sheet", "row_no", "snapshot_date", "codes", "fields",
        "project_record_id",
    )


def schema_columns(master: DataFrame) -> DataFrame:
    f = master.select("manuf_sheet", F.explode(F.map_keys("fields")).alias("field"))
    return f.groupBy("field").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("manuf_sheet").alias("sheets")
    )
