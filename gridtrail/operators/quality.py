"""Data-quality measures over each sheet's latest snapshot.

The latest snapshot of every sheet is chosen on the small snapshot index
(keys and sizes only), then the history is semi-joined to those keys so
only latest contents are parsed.  Per-row counts use map and array
functions inside the row; cells are exploded only where a cell must meet
another table (milestone names) or be listed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import (
    YELLOW,
    color_name,
    floor_percent,
    is_blank,
    is_digits,
    pair_status,
    parse_date,
    try_int,
)
from ..sources.snapshots import CONTENT_SCHEMA, ROW_NUMBER_KEY, SHEET_KEY, SNAPSHOT_KEY, distinct_snapshots
from . import cells as cell_ops
from .snapshots import _ts, latest_snapshot_keys, restrict_to


def _row_no(e: Column) -> Column:
    return e[ROW_NUMBER_KEY].cast("double").cast("int")


def rows_of(snapshots: DataFrame) -> DataFrame:
    """One row per sheet row: created_at, manuf, sheet_name, row_no, obj (with _row_number), vals."""
    r = distinct_snapshots(snapshots).select(
        *SNAPSHOT_KEY, F.explode(F.from_json("content", CONTENT_SCHEMA)).alias("obj")
    )
    return r.select(
        *SNAPSHOT_KEY,
        _row_no(F.col("obj")).alias("row_no"),
        "obj",
        F.map_filter("obj", lambda k, v: k != F.lit(ROW_NUMBER_KEY)).alias("vals"),
    )


def latest_keys(values: DataFrame, newer_than=None) -> DataFrame:
    keys = latest_snapshot_keys(values)
    if newer_than is not None:
        keys = keys.where(F.col("created_at") > newer_than)
    return keys


def latest_rows(values: DataFrame, newer_than=None) -> DataFrame:
    """Rows of each sheet's latest snapshot, optionally only snapshots newer than a bound."""
    return rows_of(restrict_to(values, latest_keys(values, newer_than)))


def _midnight_before(as_of, days: int) -> Column:
    t = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return _ts(dt.datetime.combine((t - dt.timedelta(days=days)).date(), dt.time()))


# --- rule checks ---------------------------------------------------------

ROW_RULES = ["project_no", "lot", "size", "po_item", "priority", "status", "quantity"]


def row_rule_checks(vals: Column) -> list[tuple[str, Column]]:
    """(rule name, passes) for the item rules, in reporting order."""
    project_no = F.substring_index(vals["po_no"], "-", 1)
    return [
        ("project_no", F.coalesce(project_no.rlike(r"^P[0-9]+\z"), F.lit(False))),
        ("lot", is_digits(vals["lot"])),
        ("size", is_digits(vals["size"])),
        ("po_item", F.coalesce(vals["po_item"].rlike(r"^[0-9]+\.[0-9]+\z"), F.lit(False))),
        ("priority", F.coalesce(F.lower(vals["priority"]).isin("urgent", "high", "normal"), F.lit(False))),
        ("status", F.coalesce(F.lower(vals["status"]).isin("live", "pending", "finished", "hold"), F.lit(False))),
        ("quantity", is_digits(vals["qty_of_valves"]) | is_digits(vals["qty_of_pumps"])),
    ]


def failed_rules(vals: Column) -> Column:
    checks = F.array(*[F.when(~ok, F.lit(name)) for name, ok in row_rule_checks(vals)])
    return F.filter(checks, lambda x: x.isNotNull())


def validate_rows(values: DataFrame) -> DataFrame:
    r = rows_of(values).select(*SNAPSHOT_KEY, "row_no", failed_rules(F.col("vals")).alias("failed"))
    return r.select("created_at", "manuf", "sheet_name", "row_no", "failed", (F.size("failed") == 0).alias("valid"))


# --- latest-snapshot reports ----------------------------------------------


def empty_cells_by_column(values: DataFrame) -> DataFrame:
    cells = latest_rows(values).select(F.explode("vals").alias("key", "value"))
    return (
        cells.where((F.col("key") != "comments") & (F.col("value") == ""))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("empty_cells"))
    )


def _sheet_weights(rows: DataFrame, after=None) -> DataFrame:
    """Per latest snapshot: k = rows whose start_of_production_date parses (after a date when given)."""
    d = parse_date(F.col("vals")["start_of_production_date"])
    ok = d.isNotNull() if after is None else (d > F.lit(after).cast("date"))
    return rows.groupBy(*SNAPSHOT_KEY).agg(F.count(F.when(ok, 1)).alias("k"))


def fill_rate_by_manufacturer(values: DataFrame, production_after: str = "2025-09-01") -> DataFrame:
    rows = latest_rows(values)
    counted = F.map_filter("obj", lambda k, v: k != F.lit("comments"))
    per_row = rows.select(
        *SNAPSHOT_KEY,
        "vals",
        F.size(counted).alias("n_cells"),
        F.size(F.map_filter(counted, lambda k, v: v == F.lit(""))).alias("n_empty"),
    )
    d = parse_date(F.col("vals")["start_of_production_date"])
    per_sheet = per_row.groupBy(*SNAPSHOT_KEY).agg(
        F.count(F.when(d > F.lit(production_after).cast("date"), 1)).alias("k"),
        F.sum("n_cells").alias("cells"),
        F.sum(F.col("n_cells") - F.col("n_empty")).alias("filled"),
    )
    kept = per_sheet.where(F.col("k") > 0)
    out = kept.groupBy("manuf").agg(
        F.max(F.to_date("created_at")).alias("latest_date"),
        F.sum(F.col("k") * F.col("filled")).cast("long").alias("filled"),
        F.sum(F.col("k") * F.col("cells")).cast("long").alias("cells"),
    )
    return out.select("manuf", "latest_date", "filled", "cells", floor_percent(F.col("filled"), F.col("cells")).alias("fill_percent"))


def _milestone_cells(rows: DataFrame, stages: DataFrame) -> DataFrame:
    """Cells whose key is a milestone name, skipping blank and 'NA' values."""
    names = stages.select(F.col("stage_name").alias("key")).distinct()
    cells = rows.select(*SNAPSHOT_KEY, "row_no", F.col("vals")["po_item"].alias("po_item"), F.explode("vals").alias("key", "value"))
    cells = cells.join(names, on="key", how="left_semi")
    return cells.where(~is_blank(F.col("value")) & (F.col("value") != "NA")).withColumn(
        "valid", parse_date(F.col("value")).isNotNull()
    )


def date_validity_by_manufacturer(values: DataFrame, stages: DataFrame, as_of) -> DataFrame:
    rows = latest_rows(values, newer_than=_midnight_before(as_of, 1))
    weights = _sheet_weights(rows).where(F.col("k") > 0)
    per_sheet = _milestone_cells(rows, stages).groupBy(*SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).alias("checked"), F.count(F.when(F.col("valid"), 1)).alias("valid")
    )
    j = per_sheet.join(weights, on=SNAPSHOT_KEY)
    out = j.groupBy("manuf").agg(
        F.max(F.to_date("created_at")).alias("latest_date"),
        F.sum(F.col("k") * F.col("valid")).cast("long").alias("valid"),
        F.sum(F.col("k") * F.col("checked")).cast("long").alias("checked"),
    ).where(F.col("checked") > 0)
    return out.select("manuf", "latest_date", "valid", "checked", floor_percent(F.col("valid"), F.col("checked")).alias("valid_percent"))


def invalid_date_cells(values: DataFrame, stages: DataFrame, as_of, days_back: int = 3) -> DataFrame:
    rows = latest_rows(values, newer_than=_midnight_before(as_of, days_back))
    weights = _sheet_weights(rows).where(F.col("k") > 0)
    bad = _milestone_cells(rows, stages).where(~F.col("valid"))
    j = bad.join(weights, on=SNAPSHOT_KEY)
    return j.select(
        F.to_date("created_at").alias("snapshot_date"),
        "manuf",
        "sheet_name",
        "row_no",
        "po_item",
        "key",
        "value",
        F.col("k").cast("int").alias("weight"),
    )


def code_count_mismatches(values: DataFrame) -> DataFrame:
    rows = latest_rows(values)
    kks = F.col("vals")["kks"]
    qty_text = F.when(F.col("vals")["qty_of_valves"].isNotNull(), F.col("vals")["qty_of_valves"]).otherwise(
        F.col("vals")["qty_of_pumps"]
    )
    r = rows.where(kks.isNotNull() & (kks != "") & ~kks.contains("-") & ~kks.contains("NA")).select(
        "manuf",
        "sheet_name",
        "row_no",
        F.col("vals")["po_item"].alias("po_item"),
        F.size(F.split(kks, "\n")).cast("int").alias("kks_num"),
        qty_text.alias("qty"),
    )
    return r.where(try_int(F.col("qty")).isNotNull() & (F.col("kks_num") != try_int(F.col("qty"))))


def flagged_yellow_dates(values: DataFrame, colors: DataFrame, as_of, fresh_days: int = 1) -> DataFrame:
    cut = _ts(as_of) - F.expr(f"INTERVAL {int(fresh_days)} DAYS")
    keys = latest_keys(values, newer_than=cut)
    cells = cell_ops.schedule_cells(restrict_to(values, keys), restrict_to(colors, keys))
    return cells.where(F.col("color") == YELLOW).select(
        "manuf", "sheet_name", "row_no", "po_item", "key", parse_date(F.col("value")).alias("date")
    ).where(F.col("date").isNotNull())


# --- colours and production stages ----------------------------------------

# Milestone pairs in production order: process, start key, end key.
PROCESS_PAIRS = [
    ("PATTERNS", "patterns_start", "patterns_readiness"),
    ("BODY", "body_pos_with_foundryforgings_vendor_date", "body_body_readiness"),
    ("QT_BASIC_PARTS", "qt_basic_parts_start", "qt_basic_parts_readiness"),
    ("OTHER_COMPONENTS", "other_components_start", "other_components_receipt_date"),
    ("SEMI_FINISH_MACHINING", "semifinish_machining_start", "semifinish_machining_completed"),
    ("OVERLAYING", "overlaying_start", "overlaying_completed"),
    ("FINISH_MACHINING", "finish_machining_start", "finish_machining_completed"),
    ("VALVE_ASSEMBLY", "valve_assembly_start", "valve_assembly_completed"),
    ("ASSEMBLY_WITH_ACTUATOR", "assembly_with_actuator_start", "assembly_with_actuator_completed"),
    ("TESTING", "testing_start", "testing_completed"),
    ("RES_INSPECTION", "readiness_to_res_inspection", "res_inspection_passed"),
    ("TPI_INSPECTION", "res_inspection_passed", "tpi_inspection"),
    ("PAINTING", "tpi_inspection", "final_painting"),
    ("PACKING", "final_painting", "packing_inspection_completed"),
    ("DISPATCH", "packing_inspection_completed", "dispatch_clearance_date"),
    ("SHIPMENT", "dispatch_clearance_date", "shipment_date"),
]


def current_process_stage(values: DataFrame, colors: DataFrame) -> DataFrame:
    """Per latest row: the last milestone pair whose colours give a status."""
    keys = latest_keys(values)
    vrows = latest_rows(values).select(*SNAPSHOT_KEY, "row_no", F.col("vals")["po_item"].alias("po_item"))
    crows = rows_of(restrict_to(colors, keys)).select(*SNAPSHOT_KEY, "row_no", F.col("vals").alias("c"))
    j = vrows.join(crows, on=[*SNAPSHOT_KEY, "row_no"], how="left")
    pairs = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("process", "start", "end"), p)]) for p in PROCESS_PAIRS])
    statuses = F.transform(
        pairs, lambda p: F.struct(p["process"].alias("process"), pair_status(F.col("c")[p["start"]], F.col("c")[p["end"]]).alias("status"))
    )
    j = j.withColumn("now", F.try_element_at(F.filter(statuses, lambda s: s["status"].isNotNull()), F.lit(-1)))
    return j.select(
        "manuf",
        "sheet_name",
        "row_no",
        F.regexp_replace("po_item", ",", ".").alias("po_item"),
        F.col("now.status").alias("status"),
        F.col("now.process").alias("process"),
    )


def project_stage_overview(stages_now: DataFrame) -> DataFrame:
    return stages_now.groupBy("manuf", "process", "status").agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct("sheet_name").alias("sheets")
    )


def color_usage_by_manufacturer(colors: DataFrame) -> DataFrame:
    cells = latest_rows(colors).select("manuf", F.explode("vals").alias("key", "value"))
    return cells.groupBy("manuf", color_name(F.col("value")).alias("color_name")).agg(F.count(F.lit(1)).alias("cells"))


def open_sheets_by_manufacturer(values: DataFrame) -> DataFrame:
    rows = latest_rows(values)
    open_row = ~F.coalesce(F.col("vals")["status"] == "Finished", F.lit(False))
    per_sheet = rows.groupBy(*SHEET_KEY).agg(F.max(open_row).alias("open"))
    return per_sheet.where("open").groupBy("manuf").agg(F.count(F.lit(1)).alias("open_sheets"))


def sheet_counts(values: DataFrame) -> DataFrame:
    return values.select(*SHEET_KEY).distinct().groupBy("manuf").agg(F.count(F.lit(1)).alias("sheets"))
