"""Registry de-duplication, comparison, sync and key checks."""

from __future__ import annotations

import pytest

from gridtrail.operators import registry as reg
from gridtrail.plans import registry as plans
from gridtrail.sources.versions import read_latest
from tests.oracle import duck, same_rows

SCHEMA = "side string, seq long, valve_id string, " + ", ".join(f"{a} string" for a in reg.ATTRIBUTES)


def _row(side, seq, key, **attrs):
    return (side, seq, key, *[attrs.get(a) for a in reg.ATTRIBUTES])


@pytest.mark.parametrize("sf", ["small", "medium", "odd"])
def test_dedupe_matches_sql(spark, sf, request):
    base = request.getfixturevalue(sf)
    got, want = same_rows(plans.dedupe_registry(spark, base), duck(plans.DEDUPE_REGISTRY_SQL, base, ["registry_copies"])[1])
    assert got == want


def test_key_constraints_match_sql(spark, medium):
    tables = ["portfolio", "submissions", "usage_requests", "registry_copies", "project_folders"]
    got, want = same_rows(plans.key_constraint_check(spark, medium), duck(plans.KEY_CONSTRAINT_CHECK_SQL, medium, tables)[1])
    assert got == want


def test_diff_and_sync_rules(spark):
    rows = [
        _row("sheet", 1, " A ", designation="x"),
        _row("sheet", 2, "A", designation="y", dn=" 50"),
        _row("base", 1, "A", designation="y", dn="50"),
        _row("sheet", 1, "B", designation="b1", kv=""),
        _row("base", 1, "B", designation="b2", kv=None),
        _row("sheet", 1, "C", designation="c"),
        _row("base", 1, "D", designation="d", kv=" "),
        _row("sheet", 3, "", designation="blank key"),
        _row("base", 4, None, designation="null key"),
    ]
    copies = spark.createDataFrame(rows, SCHEMA)
    compared = reg.compare(reg.dedupe(copies))
    diff = {r.valve_id: (r["class"], list(r.diff_fields)) for r in reg.registry_diff(compared).collect()}
    assert diff == {"A": ("same", []), "B": ("different", ["designation"]), "C": ("left_only", []), "D": ("right_only", [])}
    merged = {r.valve_id: r for r in reg.merged_registry(compared).collect()}
    assert {k: v.action for k, v in merged.items()} == {
        "A": "none", "B": "update_base", "C": "copy_to_base", "D": "copy_to_sheet"}
    assert merged["A"].dn == "50" and merged["B"].designation == "b1" and merged["B"].kv is None
    assert merged["D"].designation == "d" and merged["D"].kv is None
    summary = reg.diff_summary(reg.registry_diff(compared)).first().asDict()
    assert summary == {"left_only": 1, "right_only": 1, "different": 1, "same": 1, "merged": 4}


def test_sync_writes_both_sides_equal(spark, medium, tmp_path):
    summary = plans.run_registry_sync(spark, medium, str(tmp_path / "sheet"), str(tmp_path / "base"))
    a = read_latest(spark, str(tmp_path / "sheet"))
    b = read_latest(spark, str(tmp_path / "base"))
    assert a.count() == b.count() == summary["merged"]
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
