"""De-duplication of repeated snapshots against a plain-Python version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridtrail.operators.cells import schedule_cells
from gridtrail.plans import history
from gridtrail.sources import snapshots as snap
from gridtrail.sources.snapshots import SNAPSHOT_KEY, distinct_snapshots

SCHEMA = "created_at timestamp_ntz, manuf string, sheet_name string, content string"


def _rows():
    t1 = dt.datetime(2024, 5, 6, 8, 0)
    t2 = dt.datetime(2024, 5, 6, 10, 0)
    one = '[{"_row_number": 1, "a": "x"}]'
    two = '[{"_row_number": 1, "a": "y"}]'
    rows = [
        (t1, "M1", "S1", one),
        (t2, "M1", "S1", two),
        (t2, "M1", "S1", two),          # a retried insert
        (t1, "M2", "S1", one),
        (None, "M2", "S1", one),        # null run time, repeated
        (None, "M2", "S1", one),
        (t1, None, "S9", "[]"),         # null manufacturer, single
    ]
    rows += [(t1, "M3", "HOT", one)] * 300  # one hot group of copies
    return rows


def _expected(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r[0], r[1], r[2]), r)
    return sorted(seen.values(), key=repr)


def _got(df):
    return sorted((tuple(r) for r in df.select("created_at", "manuf", "sheet_name", "content").collect()), key=repr)


def test_distinct_snapshots_matches_plain_python(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert _got(distinct_snapshots(df)) == _expected(rows)


def test_distinct_snapshots_without_repeats_is_unchanged(spark):
    rows = [r for r in _rows() if r[2] != "HOT"][:2] + [_rows()[3]]
    df = spark.createDataFrame(rows, SCHEMA)
    out = distinct_snapshots(df)
    assert _got(out) == _expected(rows)
    assert "Aggregate" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_distinct_snapshots_over_the_broadcast_bound(spark, monkeypatch):
    monkeypatch.setattr(snap, "MAX_BROADCAST_REPEATS", 1)
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    assert _got(distinct_snapshots(df)) == _expected(rows)


def test_distinct_snapshots_on_odd_tables(spark, odd):
    values = spark.read.parquet(f"{odd}/schedule_values.parquet")
    got = distinct_snapshots(values)
    keys = values.select(*SNAPSHOT_KEY).distinct().count()
    assert got.count() == keys
    assert got.groupBy(*SNAPSHOT_KEY).count().where(F.col("count") > 1).count() == 0


def test_cell_view_reads_few_snapshots_at_once(spark, small):
    own = spark.newSession()
    history.schedule_cells(own, small)
    assert int(own.conf.get("spark.sql.parquet.columnarReaderBatchSize")) <= 128


def test_cells_meet_their_colors_as_stored_text(spark):
    at = dt.datetime(2024, 5, 6, 8, 0)
    values = """[{"_row_number": 2, "po_item": "7", "a": "x", "comments": "c"}, {"_row_number": 3, "a": "y"},
                 {"_row_number": 3, "a": "again"}, {"a": "no number"}]"""
    colors = """[{"_row_number": 3, "a": "red", "b": "blue"}, {"_row_number": 2, "a": "green", "comments": "red"},
                 {"_row_number": 9, "a": "red"}]"""
    stored = [(at, "M1", "S1", values)] * 2 + [(at, "M1", "S2", values), (at, "M2", "S1", None), (None, "M1", "S1", values)]
    shades = [(at, "M1", "S1", colors)] * 3 + [(at, "M2", "S1", colors), (None, "M1", "S1", colors)]
    cells = schedule_cells(spark.createDataFrame(stored, SCHEMA), spark.createDataFrame(shades, SCHEMA))
    assert sorted(tuple(r)[1:] for r in cells.collect()) == [
        ("M1", "S1", 2, "7", "a", "x", "green"), ("M1", "S1", 3, None, "a", "y", "red"),
    ]
    above, _, below = cells._jdf.queryExecution().optimizedPlan().toString().partition("Join Inner")
    assert "from_json" in above and below and "from_json" not in below
