"""Slip ranking, digests, recipients and sheet owners on hand-made rows."""

from __future__ import annotations

import datetime as dt

from gridtrail.operators import alerts as al
from gridtrail.plans import alerts, history

SLIPS = "created_at timestamp, manuf string, sheet_name string, row_no int, po_item string, key string, old_date date, new_date date, days int"
OWNERS = "project string, owner string, email string, assigned_at timestamp"
STAGES = "stage_name string, stage_name_ru string, process_en string, process_ru string"


def _data(spark):
    day = dt.datetime(2026, 2, 13, 10, 0)
    d = dt.date(2026, 1, 1)
    # Made-up slips: seven on one item, one on another sheet, one on the wrong day, one unknown key.
    slips = [(day, "Acme", "P1", r, "1.1", "testing_start", d + dt.timedelta(days=r), d + dt.timedelta(days=30), 1)
             for r in range(7)]
    slips += [(day, "Acme", "P2", 1, "2.1", "shipment_date", d, d + dt.timedelta(days=3), 3),
              (day - dt.timedelta(days=1), "Acme", "P1", 9, "1.2", "testing_start", d, d + dt.timedelta(days=1), 1),
              (day, "Acme", "P1", 8, "1.3", "not_a_stage", d, d + dt.timedelta(days=1), 1),
              (day, "Acme", "Legend", 1, "1.1", "testing_start", d, d + dt.timedelta(days=1), 1)]
    owners = [("P1", "Old", "old@example.test", dt.datetime(2025, 1, 1)), ("P1", "Ann", "ann@example.test", dt.datetime(2026, 1, 1)),
              ("P2", "Bob", None, dt.datetime(2026, 1, 1))]
    stages = [("testing_start", "Начало испытаний", "Testing", None), ("shipment_date", "Отгрузка", None, None)]
    return (spark.createDataFrame(slips, SLIPS), spark.createDataFrame(owners, OWNERS), spark.createDataFrame(stages, STAGES))


def test_first_five_and_digest(spark):
    slips, owners, stages = _data(spark)
    day = al.day_slips(slips, owners, stages, "2026-02-13")
    first = al.first_slips(day).collect()
    p1 = sorted((r.rank, r.old_date, r.more) for r in first if r.project_manuf == "P1 - Acme")
    assert [x[0] for x in p1] == [1, 2, 3, 4, 5] and all(x[2] for x in p1)
    assert [x[1] for x in p1] == [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(5)]
    assert {r.owner for r in first} == {"Ann", "Bob"}
    digest = {r.owner: r for r in al.digest(day, al.first_slips(day)).collect()}
    assert (digest["Ann"].slips, digest["Ann"].shown, digest["Ann"].email) == (7, 5, "ann@example.test")
    assert (digest["Bob"].slips, digest["Bob"].email) == (1, None)
    rec = {r.email for r in al.recipients(al.digest(day, al.first_slips(day))).collect()}
    assert rec == {"ann@example.test", "planning@plant-works.example"}
    msgs = {r.owner: r.body for r in al.messages(al.first_slips(day), al.digest(day, al.first_slips(day))).collect()}
    assert msgs["Ann"].count("<li>") == 5


def test_messages_escape_text(spark):
    day = dt.datetime(2026, 2, 13, 10, 0)
    d = dt.date(2026, 1, 1)
    # Made-up item text holding markup.
    slips = spark.createDataFrame([(day, "A<b>", "P1", 1, "<i>1</i>", "k", d, d + dt.timedelta(days=1), 1)], SLIPS)
    owners = spark.createDataFrame([("P1", "Ann", "a@example.test", day)], OWNERS)
    stages = spark.createDataFrame([("k", "K & co", None, None)], STAGES)
    s = al.day_slips(slips, owners, stages, "2026-02-13")
    body = al.messages(al.first_slips(s), al.digest(s, al.first_slips(s))).first().body
    assert "<b>" not in body and "&lt;b&gt;" in body and "&lt;i&gt;1&lt;/i&gt;" in body and "K &amp; co" in body


def test_sheet_owner_codes(spark):
    values = spark.createDataFrame(
        [("Acme", n, dt.datetime(2026, 1, 5), "[]") for n in ["P111-2", "P111", "P111-12", "P222 (old)", "Summary"]],
        "manuf string, sheet_name string, created_at timestamp, content string",
    )
    owners = spark.createDataFrame([("P111", "Ann", "a@example.test", dt.datetime(2026, 1, 1)),
                                    ("P222", "Bob", None, dt.datetime(2026, 1, 1))], OWNERS)
    manufs = spark.createDataFrame([(1, "Acme", "VM", "standard")], "manuf_id long, name string, short_name string, layout string")
    got = {r.sheet_name: (r.project, r.project_code, r.status) for r in al.resolve_owners(values, owners, manufs).collect()}
    assert got == {
        "P111-2": ("P111", "P111-VM-2", "ok"), "P111": ("P111", "P111-VM", "ok"), "P111-12": ("P111", "P111-12-VM", "ok"),
        "P222 (old)": ("P222", "P222-VM", "no_email"), "Summary": (None, "Summary-VM", "no_owner"),
    }


def test_shift_digest_nests_engineers_and_orders(spark):
    # Made-up shifts: two orders of one engineer, one without an engineer, and a second manufacturer.
    t = [dt.datetime(2026, 2, 13, h) for h in (8, 9)]
    shifts = [
        (t[1], "Acme", "P1-1", 7, "P1", "P1-AC-1", "1,2", "testing_start", "Тест", 3, "01.03.2026"),
        (t[0], "Acme", "P1-1", 9, "P1", "P1-AC-1", "1.3", "shipment_date", None, -2, ""),
        (t[0], "Acme", "P1-2", 4, "P1", "P1-AC-2", None, "testing_start", "Тест", 1, None),
        (t[0], "Acme", "P9", 4, "P9", None, "1.1", "testing_start", "Тест", 5, None),
        (t[0], "Bolt", "P1", 2, "P1", "P1-BO-1", "1.1", "testing_start", "Тест", 8, None),
    ]
    columns = (
        "created_at timestamp, manuf string, sheet_name string, row_no int, project string, po_no string, po_item string, "
        "key string, stage_name_ru string, days int, readiness_to_res_inspection string"
    )
    owners = [("P1", "Zoe", "z@x", t[0]), ("P1", "Ann", "a@x", t[1]), ("P1", "Bea", "b@x", t[1])]
    df = spark.createDataFrame(shifts, columns)
    got = {r.manuf: r for r in al.shift_digest(df, spark.createDataFrame(owners, "project string, owner string, email string, assigned_at timestamp")).collect()}
    acme = [(e.engineer, [(o.po_no, [tuple(line) for line in o.lines]) for o in e.orders]) for e in got["Acme"].engineers]
    assert acme == [
        (None, [(None, [(1, "1.1", 5, "Тест", None)])]),
        ("Ann", [
            ("P1-AC-1", [(1, "1.3", -2, "shipment_date", ""), (2, "1.2", 3, "Тест", "01.03.2026")]),
            ("P1-AC-2", [(1, None, 1, "Тест", None)]),
        ]),
    ]
    assert len(got["Acme"].record_ids) == 4 and got["Bolt"].record_ids == ["P1/2026-02-13 08:00:00/2/testing_start"]


def test_day_digest_covers_every_shift(spark, medium):
    day = alerts.REPORT_DAY
    want = [r for r in history.shift_register_export(spark, medium).collect() if str(r.created_at.date()) == day]
    rows = alerts.legacy_shift_digest(spark, medium).collect()
    assert sum(len(r.record_ids) for r in rows) == len(want) > 0
    assert sum(len(o.lines) for r in rows for e in r.engineers for o in e.orders) == len(want)
