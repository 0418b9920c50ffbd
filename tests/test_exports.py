"""Loads of exported JSON: fields left out, ragged rows and broken lines.  The lines are made up for the test."""

from __future__ import annotations

from gridtrail.sources.exports import read_records, read_workbooks


def test_records_with_missing_fields_and_broken_lines(spark, tmp_path):
    lines = [
        '{"id": "a", "fields": {"n": 3, "names": [" x", "Ы"], "unknown": 1}}',
        '{"id": "b", "fields": {}}',
        "",
        '{"id": "c", "fields": {"n": 4}',  # cut off
        '{"id": "d", "fields": {"n": "many"}}',  # not a number
        "no json",
        '{"id": "e"}',
    ]
    (tmp_path / "x.json").write_text("\n".join(lines), encoding="utf-8")
    rows, broken = read_records(spark, str(tmp_path), "n: int, names: array<string>")
    assert sorted((r.id, r.n, r.names) for r in rows.collect()) == [("a", 3, [" x", "Ы"]), ("b", None, None), ("e", None, None)]
    assert sorted(r.text for r in broken.collect()) == sorted(lines[3:6])
    assert all(r.origin.endswith("x.json") for r in broken.collect())


def test_ragged_workbook_rows(spark, tmp_path):
    rows = '[{"values": [{"formattedValue": "a"}, {}]}, {}, {"values": [{"userEnteredFormat": {"backgroundColor": {"red": 0.5}}}]}]'
    document = '{"sheets": [{"properties": {"title": "P1", "hidden": false}, "data": [{"rowData": %s}]}]}' % rows
    (tmp_path / "manuf=Acme").mkdir()
    (tmp_path / "manuf=Acme" / "book.json").write_text(document + "\n" + document[:60], encoding="utf-8")
    cells, broken = read_workbooks(spark, str(tmp_path))
    assert sorted(map(tuple, cells.select("manuf", "sheet", "row_idx", "col_idx", "value", "has_format", "red", "blue").collect())) == [
        ("Acme", "P1", 0, 0, "a", False, None, None),
        ("Acme", "P1", 0, 1, None, False, None, None),
        ("Acme", "P1", 2, 0, None, True, 0.5, None),
    ]
    assert [(r.manuf, r.text) for r in broken.collect()] == [("Acme", document[:60])]


def test_workbooks_are_parsed_once(spark, tmp_path):
    whole = '{"sheets": [{"properties": {"title": "P1"}, "data": [{"rowData": [{"values": [{"formattedValue": "a"}]}]}]}]}'
    # Cut off or odd on purpose: of the documents below only the first holds cells.
    lines = [whole, whole[:-1], "{}", '{"sheets": null}', '{"sheets": []}', "null", " "]
    (tmp_path / "book.json").write_text("\n".join(lines), encoding="utf-8")
    cells, broken = read_workbooks(spark, str(tmp_path))
    assert cells._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    assert [(r.sheet, r.value) for r in cells.collect()] == [("P1", "a")]
    assert sorted(r.text for r in broken.collect()) == sorted([whole[:-1], "null"])
