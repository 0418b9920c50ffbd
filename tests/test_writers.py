"""Writers: appends, versions and reruns leave the outputs as their jobs promise."""

from __future__ import annotations

import os

from gridtrail.plans import grids, history, quality, records, tables, usage
from gridtrail.sources.keyed import read_keyed
from gridtrail.sources.versions import read_latest, write_version


def test_incremental_copies_take_only_newer_rows(spark, medium, tmp_path):
    target = str(tmp_path / "colors")
    n1 = tables.append_colors_copy(spark, medium, target)
    n2 = tables.append_colors_copy(spark, medium, target)
    src = spark.read.parquet(os.path.join(medium, "schedule_colors.parquet"))
    assert n1 == n2 == src.count()
    typed = str(tmp_path / "typed")
    tables.append_typed_items(spark, medium, typed)
    tables.append_typed_items(spark, medium, typed)
    assert spark.read.parquet(typed).count() == tables.typed_items_incremental(spark, medium).count()


def test_registry_versions_upsert_without_deleting(spark, medium, tmp_path):
    reg = str(tmp_path / "codes")
    tables.upsert_code_registry(spark, medium, reg, "v0001", "2026-02-10 15:00:00")
    early = {r.reg_key for r in read_keyed(spark, reg).collect()}
    tables.upsert_code_registry(spark, medium, reg, "v0002")
    late = {r.reg_key for r in tables.code_registry_upsert(spark, medium).collect()}
    rows = read_keyed(spark, reg).select("reg_key").collect()
    assert len(rows) == len(early | late) and {r.reg_key for r in rows} == early | late
    master = str(tmp_path / "master")
    tables.upsert_master_schedule(spark, medium, master, "v0001")
    m = read_keyed(spark, master)
    assert m.count() == m.select("upsert_key").distinct().count() > 0
    assert any(c.startswith("field_") for c in m.columns)


def test_ingest_rerun_adds_nothing(spark, small, tmp_path):
    hist = str(tmp_path / "history")
    first = grids.ingest_run(spark, small, hist)
    second = grids.ingest_run(spark, small, hist)
    assert first == second and first["snapshots"] > 0
    stored = spark.read.parquet(os.path.join(hist, "schedule_values"))
    assert stored.count() == first["snapshots"]
    cells = grids.ingest_schedule_grids(spark, small)
    assert stored.select("created_at", "manuf", "sheet_name").distinct().count() == cells.select(
        "created_at", "manuf", "sheet_name").distinct().count()


def test_runs_are_not_repeated(spark, medium, tmp_path):
    out = str(tmp_path / "usage")
    first = usage.produce_usage_reports(spark, medium, out)
    assert first.count() == usage.unprocessed_requests(spark, medium).count()
    assert usage.produce_usage_reports(spark, medium, out).count() == 0


def test_state_is_found_by_uri_and_unfinished_versions_are_passed_over(spark, medium, tmp_path):
    target = "file://" + str(tmp_path / "colors")
    assert tables.append_colors_copy(spark, medium, target) == tables.append_colors_copy(spark, medium, target)
    out = "file://" + str(tmp_path / "report")
    write_version(spark.range(3), out)
    (tmp_path / "report" / "version=99999999T000000000000-unfinished").mkdir()
    assert read_latest(spark, out).count() == 3


def test_reports_replace_and_quarantine(spark, small, tmp_path):
    rep = str(tmp_path / "quality")
    counts = {r.report: r.rows for r in quality.publish_quality_run(spark, small, rep).collect()}
    assert set(counts) == set(quality.QUALITY_RUN_REPORTS)
    valid, bad = str(tmp_path / "valid"), str(tmp_path / "bad")
    quality.quarantine_rows(spark, small, valid, bad)
    total = quality.validate_schedule_rows(spark, small).count()
    assert spark.read.parquet(valid).count() + spark.read.parquet(bad).count() == total
    last = str(tmp_path / "last_change")
    history.publish_sheet_last_change(spark, small, last)
    manufs = {r.manuf for r in spark.read.parquet(last).select("manuf").distinct().collect()}
    assert manufs == {r.manuf for r in history.sheet_last_change_by_manufacturer(spark, small).collect()}
    arch = str(tmp_path / "archive")
    records.append_record_archive(spark, small, arch, "2026-02-13 15:00:00")
    records.append_record_archive(spark, small, arch, "2026-02-14 15:00:00")
    assert spark.read.parquet(arch).select("archived_at").distinct().count() == 2
