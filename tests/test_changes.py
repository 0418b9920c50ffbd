"""The change log and slips against a plain-Python reading of the snapshots."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os

import pyarrow.parquet as pq

from gridtrail.operators import changes
from gridtrail.plans import history


def brute_changes(values_path):
    """Consecutive distinct snapshots per sheet, rows matched on _row_number, shared keys compared."""
    t = pq.read_table(values_path).to_pylist()
    snaps = {}
    for r in t:
        snaps[(r["manuf"], r["sheet_name"], r["created_at"])] = r["content"]
    by_sheet = {}
    for (m, s, c), content in snaps.items():
        by_sheet.setdefault((m, s), []).append((c, content))
    out = set()
    for (m, s), lst in by_sheet.items():
        lst.sort()
        for (c0, old), (c1, new) in zip(lst, lst[1:]):
            old_rows = {}
            for e in json.loads(old):
                old_rows[int(float(e["_row_number"]))] = e
            for e in json.loads(new):
                rn = int(float(e["_row_number"]))
                o = old_rows.get(rn)
                if o is None:
                    continue
                for k, v in e.items():
                    if k == "_row_number" or k not in o:
                        continue
                    if v != o[k]:
                        out.add((c1, c0, m, s, rn, k, o[k], v))
    return out


def test_change_log_matches_brute_force(spark, medium):
    got = {
        (r.created_at, r.prev_created_at, r.manuf, r.sheet_name, r.row_no, r.key, r.old_value, r.new_value)
        for r in history.cell_change_log(spark, medium).collect()
    }
    want = brute_changes(os.path.join(medium, "schedule_values.parquet"))
    assert len(want) > 0
    assert got == want


def test_slips_are_later_dates_of_the_log(spark, medium):
    slips = history.date_slips(spark, medium).collect()
    assert slips and all(r.days > 0 and r.new_date > r.old_date for r in slips)
    keys = {(r.created_at, r.manuf, r.sheet_name, r.row_no, r.key) for r in slips}
    assert len(keys) == len(slips)


def snapshots(spark, sheets):
    """History rows of one made-up sheet: each entry is a list of row dicts, stored a day apart."""
    rows = [
        (dt.datetime(2026, 1, 1 + day), "Acme", "P1", json.dumps([{"_row_number": i + 2, **row} for i, row in enumerate(sheet)]))
        for day, sheet in enumerate(sheets)
    ]
    return spark.createDataFrame(rows, "created_at timestamp, manuf string, sheet_name string, content string")


def test_inserted_rows_cause_no_changes_by_item(spark):
    a, b, repeated = {"po_item": "1.1", "d": "01.02.2026"}, {"po_item": "1,2", "d": "x"}, {"po_item": "1.3", "d": "y"}
    later = {"po_item": "1.1", "d": "05.02.2026", "qty_of_pumps": "3"}
    new = {"po_item": "0.9", "d": "z"}
    blank = {"po_item": "", "d": "q"}
    history_rows = snapshots(
        spark,
        [
            [a, b, repeated, repeated, blank],
            [new, a, {**b, "po_item": "1.2"}, repeated, blank, {**repeated, "d": None}],  # a row is inserted, another moves
            [later, new, repeated],
        ],
    )
    log = changes.cell_change_log(history_rows.union(history_rows), by_item=True).collect()
    got = sorted((r.created_at.day, r.row_no, r.prev_row_no, r.po_item, r.key, r.old_value, r.new_value) for r in log)
    assert got == [
        (2, 4, 3, "1.2", "po_item", "1,2", "1.2"),
        (2, 7, 5, "1.3", "d", "y", None),
        (3, 2, 3, "1.1", "d", "01.02.2026", "05.02.2026"),
    ]
    assert changes.cell_change_log(history_rows).count() > 3  # by row number, the inserted row shifts the others


def test_item_log_matches_plain_python(spark, odd):
    t = pq.read_table(os.path.join(odd, "schedule_values.parquet")).to_pylist()
    sheets = {}
    for r in t:
        sheets.setdefault((r["manuf"], r["sheet_name"]), {})[r["created_at"]] = r["content"]
    want = set()
    for sheet, runs in sheets.items():
        for (before, old), (now, new) in itertools.pairwise(sorted(runs.items())):
            old, new = items(old), items(new)
            for item in old.keys() & new.keys():
                o, n = old[item], new[item]
                for k in o.keys() & n.keys() - {"_row_number"}:
                    if o[k] != n[k]:
                        want.add((now, before, *sheet, int(n["_row_number"]), int(o["_row_number"]), k, o[k], n[k]))
    rows = history.item_change_log(spark, odd).collect()
    got = [
        (r.created_at, r.prev_created_at, r.manuf, r.sheet_name, r.row_no, r.prev_row_no, r.key, r.old_value, r.new_value)
        for r in rows
    ]
    assert len(got) == len(set(got)) and set(got) == want and want


def items(content):
    """The rows of one snapshot by item and occurrence."""
    out, seen = {}, {}
    for row in sorted(json.loads(content), key=lambda r: r["_row_number"]):
        item = (row.get("po_item") or "").replace(",", ".")
        if item:
            seen[item] = seen.get(item, 0) + 1
            out[item, seen[item]] = row
    return out
