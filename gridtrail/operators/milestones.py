"""Milestones against the calendar: what is overdue, how long processes take, how delivery dates move."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import color_name, parse_date, project_of_sheet
from ..sources.snapshots import SHEET_KEY, SNAPSHOT_KEY
from .alerts import current_owners
from .cells import sheet_rows
from .changes import item_of, sheet_versions
from .quality import PROCESS_PAIRS, latest_keys
from .snapshots import _ts, restrict_to

FINISHED = "Finished"


def day_of(as_of) -> Column:
    """The calendar day of a reporting instant."""
    t = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return F.lit(t.date())


def _is_finished(vals: Column) -> Column:
    return F.coalesce(vals["status"] == FINISHED, F.lit(False))


def latest_rows_with_colors(values: DataFrame, colors: DataFrame, newer_than=None) -> DataFrame:
    """Rows of each sheet's latest snapshot with their cell colours ``shades``; rows without colours are left out."""
    keys = latest_keys(values, newer_than)
    shades = sheet_rows(restrict_to(colors, keys)).withColumnRenamed("vals", "shades")
    return sheet_rows(restrict_to(values, keys)).join(shades, on=[*SNAPSHOT_KEY, "row_no"])


def overdue(values: DataFrame, colors: DataFrame, stages: DataFrame, owners: DataFrame, as_of, fresh_days: int = 1) -> DataFrame:
    """Milestone cells of unfinished rows whose date has passed and which are still white or yellow.

    Only sheets captured within ``fresh_days`` count.  ``owner`` is the project's current engineer.
    """
    rows = latest_rows_with_colors(values, colors, newer_than=_ts(as_of) - F.expr(f"INTERVAL {int(fresh_days)} DAYS"))
    cells = rows.where(~_is_finished(F.col("vals"))).select(
        *SHEET_KEY, "row_no", F.replace(F.col("vals")["po_item"], F.lit(","), F.lit(".")).alias("po_item"), "shades",
        F.explode("vals").alias("key", "value"),
    )
    cells = cells.where(color_name(F.col("shades")[F.col("key")]).isin("white", "yellow"))
    cells = cells.join(stages.select(F.col("stage_name").alias("key"), "stage_name_ru"), on="key")
    late = cells.withColumn("due", parse_date(F.col("value"))).where(F.col("due") < day_of(as_of))
    late = late.withColumn("project", project_of_sheet(F.col("sheet_name")))
    return late.join(current_owners(owners).select("project", "owner"), on="project", how="left").select(
        *SHEET_KEY, "row_no", "po_item", "key", "stage_name_ru", "due", F.datediff(day_of(as_of), "due").alias("days_late"), "owner"
    )


def lead_times(values: DataFrame, colors: DataFrame) -> DataFrame:
    """Days from start to end of each finished production process, per manufacturer.

    A process is finished when both of its milestone cells are green.  The median is exact: it is
    taken over the number of items for each number of days.
    """
    pairs = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("process", "start", "end"), p)]) for p in PROCESS_PAIRS])
    rows = latest_rows_with_colors(values, colors).select("manuf", "vals", "shades", F.explode(pairs).alias("p"))
    green = [color_name(F.col("shades")[F.col(f"p.{side}")]) == "green" for side in ("start", "end")]
    start, end = (parse_date(F.col("vals")[F.col(f"p.{side}")]) for side in ("start", "end"))
    days = rows.where(green[0] & green[1]).select("manuf", F.col("p.process").alias("process"), F.datediff(end, start).alias("days"))
    counts = days.where("days >= 0").groupBy("manuf", "process", "days").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("manuf", "process").agg(
        F.sum("n").alias("items"),
        F.min("days").alias("min_days"),
        F.percentile("days", 0.5, F.col("n")).alias("median_days"),
        F.max("days").alias("max_days"),
    )


def delivery_drift(values: DataFrame) -> DataFrame:
    """Each order item's first and last promised shipment date, and how often it moved in between.

    An item ships with its last row, so the latest valid date among its rows counts; snapshots
    without one are passed over.  Runs that stored a sheet unchanged can't move a date and aren't parsed.
    """
    rows = sheet_rows(restrict_to(values, sheet_versions(values)))
    dated = rows.select(*SNAPSHOT_KEY, item_of(F.col("vals")).alias("po_item"), parse_date(F.col("vals")["shipment_date"]).alias("date"))
    promised = dated.where(F.col("po_item").isNotNull()).groupBy(*SNAPSHOT_KEY, "po_item").agg(F.max("date").alias("date"))
    w = Window.partitionBy(*SHEET_KEY, "po_item").orderBy("created_at")
    moved = promised.where(F.col("date").isNotNull()).withColumn("moved", F.lag("date").over(w) != F.col("date"))
    items = moved.groupBy(*SHEET_KEY, "po_item").agg(
        F.min_by("date", "created_at").alias("first_date"),
        F.max_by("date", "created_at").alias("last_date"),
        F.count(F.when(F.col("moved"), 1)).alias("moves"),
    )
    return items.withColumn("drift_days", F.datediff("last_date", "first_date"))


def sheet_progress(values: DataFrame, as_of) -> DataFrame:
    """Per sheet, from its latest snapshot: items, finished ones, and the next shipment of the others."""
    rows = sheet_rows(restrict_to(values, latest_keys(values)))
    finished, shipment = _is_finished(F.col("vals")), parse_date(F.col("vals")["shipment_date"])
    return rows.groupBy(*SHEET_KEY).agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(finished, 1)).alias("finished"),
        F.min(F.when(~finished & (shipment >= day_of(as_of)), shipment)).alias("next_shipment"),
    )


def status_board(
    portfolio: DataFrame, sheets: DataFrame, progress: DataFrame, late: DataFrame, slips: DataFrame, documents: DataFrame, owners: DataFrame
) -> DataFrame:
    """One line per unfinished portfolio record, summed over the schedule sheets it links to.

    Records may share a sheet, which then counts for each; a link given twice counts once.
    ``late`` and ``slips`` have a row per overdue milestone and recent slip, ``documents`` one per
    waiting document with its ``project``.
    """
    open_ = portfolio.where(~F.coalesce(F.col("status") == "ЗАВЕРШЕН", F.lit(False)))
    measures = sheets.select(*SHEET_KEY).distinct().join(progress, on=SHEET_KEY, how="left")
    for rows, name in ((late, "overdue"), (slips, "slips_14d")):
        measures = measures.join(rows.groupBy(*SHEET_KEY).agg(F.count(F.lit(1)).alias(name)), on=SHEET_KEY, how="left")
    links = open_.select("record_id", F.explode(F.array_distinct("manuf_sheets")).alias("link"))
    counts = ["items", "finished", "overdue", "slips_14d"]
    linked = links.join(measures.withColumn("link", F.concat("manuf", F.lit("_"), "sheet_name")), on="link").groupBy("record_id").agg(
        F.count(F.lit(1)).alias("sheets"), *[F.sum(c).alias(c) for c in counts], F.min("next_shipment").alias("next_shipment")
    )
    waiting = documents.groupBy(F.col("project").alias("project_no")).agg(F.count(F.lit(1)).alias("pending_docs"))
    owner = current_owners(owners).select(F.col("project").alias("project_no"), "owner")
    board = open_.select("record_id", "project_no").join(linked, on="record_id", how="left")
    board = board.join(waiting, on="project_no", how="left").join(owner, on="project_no", how="left")
    return board.fillna(0, ["sheets", *counts, "pending_docs"]).select(
        "record_id", "project_no", "owner", "sheets", *counts, "next_shipment", "pending_docs"
    )
