"""Slip alert jobs: the day's slips, their owners and the messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts as al
from ..operators import changes as change_ops
from ..session import checkpointed
from ..sources.tables import read_table

REPORT_DAY = "2026-02-13"


def _day_changes(spark, base, day, fields=()):
    """The day's cell changes; only its snapshots and the ones right before them are read in full."""
    values = read_table(spark, base, "schedule_values")
    pairs = change_ops.snapshot_pairs(values).where(F.to_date("created_at") == F.lit(day).cast("date"))
    return change_ops.cell_change_log(values, pairs, fields=fields)


def _day_slips(spark, base, day):
    slips = change_ops.date_slips(_day_changes(spark, base, day))
    return al.day_slips(slips, read_table(spark, base, "project_owners"), read_table(spark, base, "project_stages"), day)


def first_slips_per_item(spark: SparkSession, base: str, day: str = REPORT_DAY) -> DataFrame:
    return al.first_slips(_day_slips(spark, base, day))


def _digest(spark, base, day):
    slips = _day_slips(spark, base, day)
    shown = al.first_slips(slips)
    return slips, shown, al.digest(slips, shown)


def slip_alert_digest(spark: SparkSession, base: str, day: str = REPORT_DAY) -> DataFrame:
    return _digest(spark, base, day)[2]


def alert_recipients(spark: SparkSession, base: str, day: str = REPORT_DAY) -> DataFrame:
    return al.recipients(_digest(spark, base, day)[2])


def write_slip_alerts(spark: SparkSession, base: str, outbox: str, day: str = REPORT_DAY) -> DataFrame:
    """Write one message per owner with an email to ``outbox``; return owners without one as errors."""
    _, shown, digest_rows = _digest(spark, base, day)
    msgs = checkpointed(al.messages(shown, digest_rows))
    msgs.where(F.col("email").isNotNull()).withColumn("day", F.lit(day)).write.mode("append").parquet(outbox)
    return msgs.where(F.col("email").isNull()).select("owner", F.lit("no_email").alias("error"))


def resolve_sheet_owners(spark: SparkSession, base: str) -> DataFrame:
    return al.resolve_owners(
        read_table(spark, base, "schedule_values"), read_table(spark, base, "project_owners"),
        read_table(spark, base, "manufacturers"),
    )


def legacy_shift_digest(spark: SparkSession, base: str, day: str = REPORT_DAY) -> DataFrame:
    """The day's date shifts as one message per manufacturer, by engineer and purchase order.

    ``project_names`` gives the portfolio name of each project that the message mentions.
    """
    changes = _day_changes(spark, base, day, fields=("po_no", "res_po", "readiness_to_res_inspection"))
    shifts = change_ops.shift_register(changes, read_table(spark, base, "project_stages"), keep=("sheet_name", "po_no", "res_po", "readiness_to_res_inspection"))
    shifts = checkpointed(shifts.withColumn("po_no", F.coalesce("po_no", "res_po")))
    names = read_table(spark, base, "portfolio").groupBy(F.col("project_no").alias("project")).agg(
        F.max_by("name", "created_time").alias("name")
    )
    named = shifts.select("manuf", "project").distinct().join(names, on="project")
    named = named.groupBy("manuf").agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("project", "name")))).alias("project_names"))
    return al.shift_digest(shifts, read_table(spark, base, "project_owners")).join(named, on="manuf", how="left")
