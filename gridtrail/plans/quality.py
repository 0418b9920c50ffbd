"""Schedule quality jobs: one function per report, plus the scorecard."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes as change_ops
from ..operators import quality as q
from ..operators.snapshots import restrict_to
from ..session import checkpointed
from ..sources.tables import read_table
from ..sources.versions import write_version
from . import history
from .history import REPORT_AS_OF, _as_timestamp


def _t(spark, base, name):
    return read_table(spark, base, name)


def _values(spark, base, given: DataFrame | None) -> DataFrame:
    """The stored values, or the part of them that a caller holds already."""
    return _t(spark, base, "schedule_values") if given is None else given


def validate_schedule_rows(spark: SparkSession, base: str) -> DataFrame:
    return _as_timestamp(q.validate_rows(_t(spark, base, "schedule_values")), "created_at")


def empty_cells_by_column(spark: SparkSession, base: str) -> DataFrame:
    return q.empty_cells_by_column(_t(spark, base, "schedule_values"))


def fill_rate_by_manufacturer(spark: SparkSession, base: str, values: DataFrame | None = None) -> DataFrame:
    return q.fill_rate_by_manufacturer(_values(spark, base, values))


def date_validity_by_manufacturer(spark: SparkSession, base: str, as_of: str = REPORT_AS_OF, values: DataFrame | None = None) -> DataFrame:
    return q.date_validity_by_manufacturer(_values(spark, base, values), _t(spark, base, "project_stages"), as_of)


def invalid_date_cells(spark: SparkSession, base: str, as_of: str = REPORT_AS_OF, values: DataFrame | None = None) -> DataFrame:
    return q.invalid_date_cells(_values(spark, base, values), _t(spark, base, "project_stages"), as_of)


def code_count_mismatches(spark: SparkSession, base: str, values: DataFrame | None = None) -> DataFrame:
    return q.code_count_mismatches(_values(spark, base, values))


def flagged_yellow_dates(
    spark: SparkSession, base: str, as_of: str = REPORT_AS_OF, values: DataFrame | None = None, colors: DataFrame | None = None
) -> DataFrame:
    return q.flagged_yellow_dates(_values(spark, base, values), _t(spark, base, "schedule_colors") if colors is None else colors, as_of)


def current_process_stage(spark: SparkSession, base: str) -> DataFrame:
    return q.current_process_stage(_t(spark, base, "schedule_values"), _t(spark, base, "schedule_colors"))


def project_stage_overview(spark: SparkSession, base: str) -> DataFrame:
    return q.project_stage_overview(current_process_stage(spark, base))


def color_usage_by_manufacturer(spark: SparkSession, base: str) -> DataFrame:
    return q.color_usage_by_manufacturer(_t(spark, base, "schedule_colors"))


def open_sheets_by_manufacturer(spark: SparkSession, base: str) -> DataFrame:
    return q.open_sheets_by_manufacturer(_t(spark, base, "schedule_values"))


def manufacturer_scorecard(spark: SparkSession, base: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """One line per manufacturer: sheets, open and stale sheets, mismatches, recent slips, fill and validity."""
    values = _t(spark, base, "schedule_values")
    colors = _t(spark, base, "schedule_colors")
    stages = _t(spark, base, "project_stages")
    manufs = _t(spark, base, "manufacturers").select(F.col("name").alias("manuf"))
    cut = change_ops._ts(as_of) - F.expr("INTERVAL 14 DAYS")
    # Only pairs whose newer snapshot lies in the last two weeks are compared.
    recent = change_ops.snapshot_pairs(values).where(F.col("created_at") > cut)
    slips = change_ops.date_slips(change_ops.cell_change_log(values, recent))

    def count_by(df, name):
        return df.groupBy("manuf").agg(F.count(F.lit(1)).alias(name))

    parts = [
        q.sheet_counts(values),
        q.open_sheets_by_manufacturer(values),
        count_by(change_ops.stale_sheets(values, colors, _t(spark, base, "manufacturers"), as_of), "stale_sheets"),
        count_by(q.code_count_mismatches(values), "mismatches"),
        count_by(slips.where(F.col("created_at") > cut), "slips_14d"),
        q.fill_rate_by_manufacturer(values).select("manuf", "fill_percent"),
        q.date_validity_by_manufacturer(values, stages, as_of).select("manuf", "valid_percent"),
    ]
    out = manufs
    for p in parts:
        out = out.join(p, on="manuf", how="left")
    counts = ["sheets", "open_sheets", "stale_sheets", "mismatches", "slips_14d"]
    return out.select(
        "manuf",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        "fill_percent",
        "valid_percent",
    )


# The reports of the regular quality run, by name.
QUALITY_RUN_REPORTS = [
    "code_count_mismatches",
    "invalid_date_cells",
    "stale_sheets",
    "flagged_yellow_dates",
    "date_slips",
    "fill_rate_by_manufacturer",
    "date_validity_by_manufacturer",
]


def quality_reports(spark: SparkSession, base: str, as_of: str = REPORT_AS_OF) -> dict[str, DataFrame]:
    """The reports by name.

    All but the slips look only at each sheet's newest snapshot and its baseline.  These few are picked
    from the history once and kept in the checkpoint folder, so that no report searches the history again.
    """
    stored = _t(spark, base, "schedule_values")
    keys = checkpointed(change_ops.current_and_baseline_keys(stored, as_of))
    values = checkpointed(restrict_to(stored, keys, null_safe=True))
    colors = checkpointed(restrict_to(_t(spark, base, "schedule_colors"), keys, null_safe=True))
    return {
        "code_count_mismatches": code_count_mismatches(spark, base, values),
        "invalid_date_cells": invalid_date_cells(spark, base, as_of, values),
        "stale_sheets": stale_sheets_report(spark, base, as_of, values, colors),
        "flagged_yellow_dates": flagged_yellow_dates(spark, base, as_of, values, colors),
        "date_slips": history.date_slips(spark, base),
        "fill_rate_by_manufacturer": fill_rate_by_manufacturer(spark, base, values),
        "date_validity_by_manufacturer": date_validity_by_manufacturer(spark, base, as_of, values),
    }


def stale_sheets_report(
    spark: SparkSession, base: str, as_of: str = REPORT_AS_OF, values: DataFrame | None = None, colors: DataFrame | None = None
) -> DataFrame:
    return history.stale_sheets(spark, base, as_of, values, colors)


def _count_rows(reports: dict[str, DataFrame]) -> DataFrame:
    counts = [df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("report"), "rows")
              for name, df in reports.items()]
    return reduce(DataFrame.unionByName, counts)


def schedule_quality_run(spark: SparkSession, base: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Row counts of the seven quality reports."""
    return _count_rows(quality_reports(spark, base, as_of))


def publish_quality_run(spark: SparkSession, base: str, out_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Publish each report as the newest version under ``out_dir/<report>``; empty reports are written empty.

    Readers take the newest version (``read_latest``), which replaces the
    previous report as a whole; nothing earlier is rewritten.
    """
    reports = quality_reports(spark, base, as_of)
    written = {name: write_version(df, os.path.join(out_dir, name)) for name, df in reports.items()}
    return _count_rows({n: spark.read.parquet(v) for n, v in written.items()})


BUNDLE_REPORTS = ["code_count_mismatches", "empty_cells_by_column"]
SUMMARY_COLUMNS_SHOWN = 12


def _summary(name: str, df: DataFrame) -> DataFrame:
    cols = df.columns
    listed = ", ".join(cols[:SUMMARY_COLUMNS_SHOWN]) + (", …" if len(cols) > SUMMARY_COLUMNS_SHOWN else "")
    return df.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
        F.lit(name).alias("title"), "n_rows", F.lit(len(cols)).cast("int").alias("n_columns"),
        F.lit(listed).alias("column_list"),
    )


def schedule_quality_bundle(spark: SparkSession, base: str) -> DataFrame:
    """One summary row per bundled report."""
    reports = {"code_count_mismatches": code_count_mismatches(spark, base), "empty_cells_by_column": empty_cells_by_column(spark, base)}
    return reduce(DataFrame.unionByName, [_summary(n, d) for n, d in reports.items()])


def write_quality_bundle(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write each bundled report as its own output, then the summary table."""
    reports = {"code_count_mismatches": code_count_mismatches(spark, base), "empty_cells_by_column": empty_cells_by_column(spark, base)}
    paths = {name: write_version(df, os.path.join(out_dir, name)) for name, df in reports.items()}
    written = {n: spark.read.parquet(v) for n, v in paths.items()}
    summary = reduce(DataFrame.unionByName, [_summary(n, d) for n, d in written.items()])
    write_version(summary, os.path.join(out_dir, "summary"))
    return summary


def quarantine_rows(spark: SparkSession, base: str, valid_out: str, quarantine_out: str) -> None:
    """Split checked rows: passing rows to ``valid_out``, failing ones with their rule names to ``quarantine_out``."""
    checked = checkpointed(validate_schedule_rows(spark, base))
    checked.where("valid").drop("failed").write.mode("append").parquet(valid_out)
    checked.where(~F.col("valid")).write.mode("append").parquet(quarantine_out)
