"""Sheet export ingest on a hand-made workbook with odd rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from gridtrail.operators import grids as g

GRID = (
    "fetched_at timestamp, manuf string, sheet string, hidden boolean, row_idx int, "
    "cells array<struct<value:string,format:struct<background:struct<red:double,green:double,blue:double>>>>"
)
MANUF = "manuf_id long, name string, short_name string, layout string"
T = dt.datetime(2026, 2, 16, 6, 0, 0)
GREEN = {"background": {"red": 147 / 255, "green": 196 / 255, "blue": 125 / 255}}


def c(value, fmt=None):
    return {"value": value, "format": fmt}


def _grids(spark):
    # A made-up two-row-header tab, a one-row tab, tabs that are never loaded and a tab without an anchor.
    two = [
        (0, [c("Schedule P1")]),
        (2, [c("PO No."), c("Lot"), c("BODY"), c(None), c("Status\nnow"), c(None), c("KKS")]),
        (3, [c(None), c(None), c("readiness"), c("start"), c(None), c("extra"), c(None)]),
        (4, [c("P1-VM-01", GREEN), c("'1"), c("01.02.2026", {"background": None}), None, c(None, GREEN),
             c("x", {"background": {"red": 1.0, "green": None, "blue": 0.0}}), c("10(20)KBF71AA201(202)")]),
        (6, [c("P1-VM-02"), c("2")]),
        (7, [c(None)]),
    ]
    one = [(1, [c("PO No."), c("PO No."), c("Size")]), (2, [c("P2-VM-01"), c("x"), c("5")])]
    rows = [(T, "Acme", "P1", False, i, cells) for i, cells in two]
    rows += [(T, "Acme", "P2 clash", False, i, cells) for i, cells in one]
    rows += [(T, "Acme", "P1 archive", True, 0, [c("PO No.")]), (T, "Acme", "Summary", False, 0, [c("PO No.")]),
             (T, "Acme", "P9", False, 0, [c("nothing")]), (T, "Acme", "p3", False, 0, [c("PO No.")])]
    rows += [(T, "Ord", "P5 orders", False, 0, [c("RES PO"), c("kks")]), (T, "Ord", "P5 orders", False, 1, [c("P5"), c("1(2)AB")]),
             (T, "Ord", "P6", False, 0, [c("PO No.")])]
    rows += rows[:2]  # exact repeats of grid rows
    return spark.createDataFrame(rows, GRID)


def _manufs(spark):
    return spark.createDataFrame([(1, "Acme", "AC", "two_row"), (2, "Ord", "OR", "orders")], MANUF)


def test_selection_and_headers(spark):
    grids, manufs = _grids(spark), _manufs(spark)
    tabs = {(r.manuf, r.sheet) for r in g.select_project_sheets(grids, manufs).collect()}
    assert tabs == {("Acme", "P1"), ("Acme", "P2 clash"), ("Acme", "P9"), ("Ord", "P5 orders")}
    loc = {r.sheet: (r.header_row, r.data_start, r.depth, r.status) for r in g.locate_header(grids, manufs).collect()}
    assert loc == {"P1": (2, 4, 2, "ok"), "P2 clash": (1, 2, 1, "ok"), "P9": (None, None, None, "no_header"),
                   "P5 orders": (0, 1, 1, "ok")}
    names = {(r.sheet, r.col_idx): (r.name, r.ok) for r in g.header_names(grids, manufs).collect()}
    assert names == {
        ("P1", 0): ("po_no", True), ("P1", 1): ("lot", True), ("P1", 2): ("body_readiness", True),
        ("P1", 3): ("body_start", True), ("P1", 4): ("status_now", True), ("P1", 5): ("body_extra", True),
        ("P1", 6): ("kks", True),
        ("P2 clash", 0): ("po_no", False), ("P2 clash", 1): ("po_no", False), ("P2 clash", 2): ("size", False),
        ("P5 orders", 0): ("res_po", True), ("P5 orders", 1): ("kks", True),
    }


def test_decoded_cells_and_stored_snapshot(spark):
    grids, manufs = _grids(spark), _manufs(spark)
    cells = {(r.sheet, r.row_no, r.col_idx): (r.value, r.color) for r in g.decode_cells(grids, manufs).collect()}
    p1 = {k[1:]: v for k, v in cells.items() if k[0] == "P1"}
    assert p1[(1, 0)] == ("P1-VM-01", "(147, 196, 125)")
    assert p1[(1, 1)] == ("1", "(255, 255, 255)")
    assert p1[(1, 2)] == ("01.02.2026", "(255, 255, 255)")
    assert p1[(1, 3)] == ("NULL", "NULL")
    assert p1[(1, 4)] == ("", "(147, 196, 125)")
    assert p1[(1, 5)] == ("x", "(255, 0, 0)")
    assert p1[(2, 0)] == ("NULL", "NULL") and p1[(3, 6)] == ("NULL", "NULL") and p1[(3, 1)] == ("2", "(255, 255, 255)")
    assert max(k[0] for k in p1) == 3
    stored = g.stored_cells(grids, manufs)
    assert stored.where(F.col("sheet_name") == "P2 clash").count() == 0
    kks = {(r.sheet_name, r.row_no): r.value for r in stored.where(F.col("key") == "kks").collect()}
    assert kks[("P1", 1)] == "10KBF71AA201\n10KBF71AA202\n20KBF71AA201\n20KBF71AA202"
    assert kks[("P5 orders", 1)] == "1(2)AB"
    doc = g.snapshot_documents(stored.where(F.col("sheet_name") == "P1"), "value").first()
    rows = json.loads(doc.content)
    assert [r["_row_number"] for r in rows] == [1, 2, 3]
    assert rows[0]["po_no"] == "P1-VM-01" and rows[0]["body_start"] == "NULL"
