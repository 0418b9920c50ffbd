"""The schedule quality reports against a plain-Python reading of the newest snapshots."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridtrail.functions.parsing import color_name, pair_status
from gridtrail.operators.quality import PROCESS_PAIRS
from gridtrail.plans import quality


def newest(path: str) -> dict:
    """``(manuf, sheet_name) -> (created_at, rows)`` of each sheet's newest snapshot, repeats counted once."""
    out = {}
    for r in pq.read_table(path).to_pylist():
        key = (r["manuf"], r["sheet_name"])
        if key not in out or r["created_at"] > out[key][0]:
            out[key] = (r["created_at"], json.loads(r["content"]))
    return out


@pytest.fixture(scope="module")
def values(medium):
    return newest(os.path.join(medium, "schedule_values.parquet"))


@pytest.fixture(scope="module")
def colors(medium):
    return newest(os.path.join(medium, "schedule_colors.parquet"))


def row_number(row: dict) -> int:
    return int(float(row["_row_number"]))


def test_empty_cells(spark, medium, values):
    want = Counter(k for _, rows in values.values() for row in rows for k, v in row.items() if v == "" and k != "comments")
    got = {r["key"]: r["empty_cells"] for r in quality.empty_cells_by_column(spark, medium).collect()}
    assert want and got == dict(want)


def test_code_count_mismatches(spark, medium, values):
    want = []
    for (manuf, sheet), (_, rows) in values.items():
        for row in rows:
            codes = row.get("kks")
            quantity = row.get("qty_of_valves") if row.get("qty_of_valves") is not None else row.get("qty_of_pumps")
            if not codes or "-" in codes or "NA" in codes or not str(quantity).strip().isdigit():
                continue
            if len(codes.split("\n")) != int(quantity):
                want.append((manuf, sheet, row_number(row), len(codes.split("\n"))))
    got = [(r.manuf, r.sheet_name, r.row_no, r.kks_num) for r in quality.code_count_mismatches(spark, medium).collect()]
    assert want and sorted(got) == sorted(want)


def test_open_sheets(spark, medium, values):
    want = Counter(manuf for (manuf, _), (_, rows) in values.items() if any(row.get("status") != "Finished" for row in rows))
    got = {r.manuf: r.open_sheets for r in quality.open_sheets_by_manufacturer(spark, medium).collect()}
    assert want and got == dict(want)


def test_color_usage(spark, medium, colors):
    cells = Counter(
        (manuf, v) for (manuf, _), (_, rows) in colors.items() for row in rows for k, v in row.items() if k != "_row_number"
    )
    codes = spark.createDataFrame([(v,) for v in {v for _, v in cells}], "code string")
    names = {r.code: r.name for r in codes.select("code", color_name(codes["code"]).alias("name")).collect()}
    want = Counter()
    for (manuf, code), n in cells.items():
        want[manuf, names[code]] += n
    got = {(r.manuf, r.color_name): r.cells for r in quality.color_usage_by_manufacturer(spark, medium).collect()}
    assert want and got == dict(want)


def test_current_stage_is_the_last_pair_with_a_status(spark, medium, values, colors):
    shades = {}
    for (manuf, sheet), (at, rows) in colors.items():
        if values.get((manuf, sheet), (None,))[0] == at:
            shades |= {(manuf, sheet, row_number(row)): row for row in rows}
    pairs = {(row.get(a), row.get(b)) for row in shades.values() for _, a, b in PROCESS_PAIRS}
    table = spark.createDataFrame(list(pairs), "a string, b string")
    status = {(r.a, r.b): r.status for r in table.select("a", "b", pair_status(table["a"], table["b"]).alias("status")).collect()}
    want = defaultdict(lambda: (None, None))
    for (manuf, sheet), (_, rows) in values.items():
        for row in rows:
            key = (manuf, sheet, row_number(row))
            shade = shades.get(key, {})
            found = [(status[shade.get(a), shade.get(b)], name) for name, a, b in PROCESS_PAIRS if shade]
            want[key] = next((x for x in reversed(found) if x[0] is not None), (None, None))
    got = {(r.manuf, r.sheet_name, r.row_no): (r.status, r.process) for r in quality.current_process_stage(spark, medium).collect()}
    assert any(s for s, _ in got.values()) and got == dict(want)


def test_run_reads_the_history_once_for_all_reports_on_newest_snapshots(spark, small, tmp_path):
    """Each report of the run holds what it holds on its own, also where keys are null and snapshots are stored twice."""
    base = str(tmp_path)
    for name in ("schedule_values", "schedule_colors", "project_stages", "manufacturers"):
        table = spark.read.parquet(os.path.join(small, name + ".parquet"))
        if name.startswith("schedule"):
            manuf, last = table.agg(F.min("manuf"), F.max("created_at")).first()
            newest_rows = table.where(F.col("created_at") == F.lit(last).cast(table.schema["created_at"].dataType))
            nulls = [newest_rows.withColumn(c, F.lit(None).cast(table.schema[c].dataType)) for c in ("manuf", "sheet_name", "created_at")]
            for more in [table.where(F.col("manuf") == manuf), *nulls]:
                table = table.unionByName(more)
        table.write.parquet(os.path.join(base, name + ".parquet"))
    reports = quality.quality_reports(spark, base)
    assert list(reports) == quality.QUALITY_RUN_REPORTS
    for name, report in reports.items():
        alone = getattr(quality, name, None) or getattr(quality.history, name)
        want = sorted(map(repr, alone(spark, base).collect()))
        assert sorted(map(repr, report.collect())) == want
        assert name == "date_slips" or not any("schedule_" in file for file in report.inputFiles())
    assert any("manuf=None" in repr(row) for row in reports["stale_sheets"].collect())
