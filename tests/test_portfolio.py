"""Dashboard counts and the leads export."""

from __future__ import annotations

import datetime as dt

from gridtrail.operators import portfolio as pf
from gridtrail.plans import portfolio as plans
from tests.oracle import duck, same_rows

PORTFOLIO_SCHEMA = (
    "record_id string, project_no string, name string, status string, project_type string, site string, "
    "manufacturers string, manuf_sheets array<string>, emails array<string>, created_time timestamp"
)


def _portfolio(spark, rows):
    t = dt.datetime(2026, 1, 1)
    full = [(f"r{i}", f"P{i}", "n", st, ty, site, man, [], [], t) for i, (st, ty, site, man) in enumerate(rows)]
    return spark.createDataFrame(full, PORTFOLIO_SCHEMA)


def test_type_counts_cleaning(spark):
    df = _portfolio(spark, [
        (None, "И", None, None),
        ("В РАБОТЕ", "С / И", None, None),
        ("В РАБОТЕ", "C", None, None),
        ("В РАБОТЕ", "Х", None, None),
        ("ЗАВЕРШЕН", "И", None, None),
        ("В РАБОТЕ", None, None, None),
    ])
    got = [(r.position, r.code, r.n) for r in pf.type_counts(df).orderBy("position").collect()]
    assert got == [(1, "И", 1), (2, "С", 1), (3, "И/С", 1), (4, "П", 0), (5, "И/П", 0), (6, "", 3)]


def test_site_counts(spark):
    df = _portfolio(spark, [
        (None, None, " Kaldera NPP ", None),
        (None, None, "АЭС «Кальдера»", None),
        (None, None, "Site  A", None),
        (None, None, "Site A", None),
        (None, None, "  ", None),
        (None, None, None, None),
        ("ЗАВЕРШЕН", None, "Site A", None),
    ])
    got = [(r.site, r.n, r.is_total) for r in pf.site_counts(df).collect()]
    assert got[0] == ("АЭС «Кальдера»", 2, False)
    assert sorted(got[1:4]) == [("", 1, False), ("Site  A", 1, False), ("Site A", 1, False)]
    assert got[4] == ("Итого:", 5, True)


def test_manufacturer_counts(spark):
    df = _portfolio(spark, [
        (None, None, None, "Acme, TBD, in-house tender, Velmora, Acme"),
        (None, None, None, "Acme,Other, Unknown maker"),
        ("ЗАВЕРШЕН", None, None, "Acme"),
    ])
    known = spark.createDataFrame([(1, "Velmora", "VM", "standard")], "manuf_id long, name string, short_name string, layout string")
    got = {(r.manufacturer, r.n) for r in pf.manufacturer_counts(df, known).collect()}
    assert got == {("Acme", 2), ("Acme,Other", 1)}


def test_leads_export_matches_sql(spark, small):
    got, want = same_rows(
        plans.leads_export(spark, small),
        duck(plans.LEADS_EXPORT_SQL, small, ["orders", "customer", "nation"])[1],
    )
    assert got == want
    assert len(got) > 0
