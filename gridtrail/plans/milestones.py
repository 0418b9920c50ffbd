"""Jobs on overdue milestones, lead times, delivery dates and the project review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes, documents
from ..operators import milestones as m
from ..operators.snapshots import _ts
from ..sources.tables import read_table
from .history import REPORT_AS_OF

RECENT_DAYS = 14


def _tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, name) for name in names]


def overdue_milestones(spark: SparkSession, base: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Milestones whose date has passed without the supplier marking them done, with the engineer to chase them."""
    return m.overdue(*_tables(spark, base, "schedule_values", "schedule_colors", "project_stages", "project_owners"), as_of)


def process_lead_times(spark: SparkSession, base: str) -> DataFrame:
    """How many days each manufacturer takes for each production process."""
    return m.lead_times(*_tables(spark, base, "schedule_values", "schedule_colors"))


def delivery_date_drift(spark: SparkSession, base: str) -> DataFrame:
    """First promised against current shipment date of every order item."""
    return m.delivery_drift(read_table(spark, base, "schedule_values"))


def project_status_board(spark: SparkSession, base: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The project review: progress, overdue milestones, recent slips, next shipment and waiting documents."""
    values, portfolio, owners, subs, folders = _tables(
        spark, base, "schedule_values", "portfolio", "project_owners", "submissions", "project_folders"
    )
    recent = _ts(as_of) - F.expr(f"INTERVAL {RECENT_DAYS} DAYS")
    slips = changes.date_slips(changes.cell_change_log(values, changes.snapshot_pairs(values).where(F.col("created_at") > recent)))
    waiting = documents.folder_match(subs, folders).join(documents.pending(subs).select("id"), on="id", how="left_semi")
    late = overdue_milestones(spark, base, as_of)
    return m.status_board(portfolio, values, m.sheet_progress(values, as_of), late, slips, waiting, owners)
