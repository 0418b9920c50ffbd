"""Material-usage tables, code matching and labels."""

from __future__ import annotations

import datetime as dt

from gridtrail.operators import usage as u
from gridtrail.plans import usage as plans

WB = "request_id string, kind string, file_name string, row_idx int, cells array<string>"
REQ = "request_id string, po_no string, codes string, start_date string, end_date string, processed boolean, created_at timestamp"


def _workbooks(spark):
    # Made-up workbooks: a title row, a blank row, the header, data with a continuation row and a total row.
    po = [
        (0, ["Purchase order"]), (1, []), (2, ["No", "Description", "KKS Code", "Product type", "Qty"]),
        (3, ["1", "V", "K1", "Gate valve", "1"]), (4, ["2", "V", "K2", "Ball valve", "1"]),
        (5, ["3", "V", "K2", "Ball valve", "1"]), (6, ["4", "V", "K3", None, "1"]), (7, ["5", "V", "-", "x", "1"]),
        (8, [None, "Total", None, None, "5"]),
    ]
    cs = [
        (0, ["Customer supplied parts"]),
        (1, ["Number", "Equipment type", "Equipment", "Qty", "Project", "HNS Code", "KKS", "Price USD"]),
        (2, ["1", "T", "Nut", "1", "P1", "H1", "K1", "10.00"]),
        (3, ["2", None, "Seal", "1", None, "H2", None, "5.00"]),
        (4, ["3", "T", "Gasket", "1", "P1", "H3", "K2", "4.00"]),
        (5, ["4", "T", "Bolt", "1", "P1", "H4", "K3", "7.00"]),
        (6, ["5", "T", "Nut", "1", "P1", None, "K3", "1.00"]),
        (7, ["6", "T", "Ring", "1", "P1", "H6", "K9", "bad"]),
    ]
    rows = [("R1", "PO", "R1_PO.xlsx", i, c) for i, c in po] + [("R1", "CS", "R1_CS.xlsx", i, c) for i, c in cs]
    return spark.createDataFrame(rows, WB)


def _requests(spark, codes="K1, K2, K3"):
    t = dt.datetime(2026, 1, 5)
    return spark.createDataFrame(
        [("R1", "P1-VM-01", codes, "2025-04-05", "2025-12-31", None, t),
         ("R2", "P2-VM-01", "K1", "2025-4-5", "2025-12-31", False, t)], REQ)


def test_tables_lines_and_totals(spark):
    wb, req = _workbooks(spark), _requests(spark)
    po, cs = u.po_code_table(wb), u.cs_parts_table(wb)
    assert sorted((r.row_idx, r.kks, r.product_type) for r in po.collect()) == [
        (3, "K1", "Gate valve"), (4, "K2", "Ball valve"), (5, "K2", "Ball valve"), (6, "K3", None)]
    csr = {r.row_idx: r for r in cs.collect()}
    assert sorted(csr) == [2, 3, 4, 5, 7]
    assert (csr[3].kks, csr[3].project, csr[3].eq_type) == ("K1", "P1", None)
    assert csr[7].price_usd is None and str(csr[2].price_usd) == "10.00"
    hits = u.code_hits(req, po, cs)
    m = u.code_matches(req, hits)
    got = sorted((r.request_id, r.position, r.code, r.po_matches, r.cs_matches, r.accepted, r.code_no) for r in m.collect())
    assert got == [
        ("R1", 1, "K1", 1, 2, True, 1), ("R1", 2, "K2", 2, 1, False, None), ("R1", 3, "K3", 1, 1, True, 2),
        ("R2", 1, "K1", 0, 0, False, None)]
    lines = u.usage_lines(m, hits, po, cs)
    assert sorted((r.code_no, r.code, r.cs_row_idx, r.product_type, r.material) for r in lines.collect()) == [
        (1, "K1", 2, "Gate valve", "Nut"), (1, "K1", 3, "Gate valve", "Seal"), (2, "K3", 5, None, "Bolt")]
    totals = {r.request_id: r for r in u.usage_totals(req, m, lines, hits, po).collect()}
    assert (totals["R1"].codes, totals["R1"].n_codes, totals["R1"].pieces, totals["R1"].product_types) == (
        "K1, K3", 2, 6, "Gate valve")
    assert str(totals["R1"].total_usd) == "22.00"
    assert (totals["R2"].codes, totals["R2"].pieces, str(totals["R2"].total_usd)) == ("", 0, "0.00")


def test_substring_matching_matches_brute_force(spark, medium):
    req = plans._req(spark, medium)
    po = plans.po_code_table(spark, medium).collect()
    cs = plans.cs_parts_table(spark, medium).collect()
    got = {(r.request_id, r.position): (r.po_matches, r.cs_matches) for r in plans.request_code_matches(spark, medium).collect()}
    n = 0
    for r in req.collect():
        for pos, code in enumerate(r.codes.split(", "), start=1):
            want = (
                sum(1 for p in po if p.request_id == r.request_id and code in p.kks),
                sum(1 for c in cs if c.request_id == r.request_id and c.kks is not None and code in c.kks),
            )
            assert got[(r.request_id, pos)] == want
            n += 1
    assert n == len(got) and n > 0


def test_short_and_odd_codes_match_as_substrings(spark):
    texts = ["12ABC345DE678", "12ABC345DE679\n12ABC345DE678", "AB", "", None, "ABABABABABAB", "x12abc345de678"]
    asked = ["12ABC345DE678, 345DE67, DE678", "AB, 12ABC345DE67", "A, Z", "", "ABABAB, BABABA, ABABABABABABAB"]
    t = dt.datetime(2026, 1, 5)
    req = spark.createDataFrame([(str(i), "P", codes, "", "", None, t) for i, codes in enumerate(asked)], REQ)
    rows = [(str(i), row, text) for i in range(len(asked)) for row, text in enumerate(texts)]
    lines = spark.createDataFrame(rows, "request_id string, row_idx int, kks string")
    got = {(r.request_id, r.code): (r.po_matches, r.cs_matches) for r in u.code_matches(req, u.code_hits(req, lines, lines.limit(0))).collect()}
    want = {(str(i), code): (sum(code in t for t in texts if t is not None), 0) for i, codes in enumerate(asked) for code in codes.split(", ")}
    assert got == want


def test_period_labels(spark):
    got = {r.request_id: r for r in u.period_labels(_requests(spark)).collect()}
    assert list(got) == ["R1"]
    r = got["R1"]
    assert (r.start_ru, r.end_ru, r.start_en, r.end_en, r.end_short) == (
        "«5» апреля 2025 г.", "«31» декабря 2025 г.", "April 5, 2025", "December 31, 2025", "31.12.2025")


def test_workbook_extents(spark):
    rows = [("R", "PO", "f", 0, ["a", None]), ("R", "PO", "f", 2, ["", "", "x", ""]), ("R", "PO", "f", 5, [None, ""]),
            ("R", "CS", "g", 0, [None])]
    got = {r.kind: (r.n_rows, r.n_cols, r.n_blank_rows) for r in u.workbook_extents(spark.createDataFrame(rows, WB)).collect()}
    assert got == {"PO": (3, 3, 1), "CS": (0, 0, 0)}
