"""Overdue milestones, lead times, delivery dates and the project board against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import statistics
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from gridtrail.operators.quality import PROCESS_PAIRS
from gridtrail.plans import history, milestones

AS_OF = dt.datetime(2026, 2, 13, 15)
NAMES = {"(255, 255, 255)": "white", "(147, 196, 125)": "green", "(255, 255, 0)": "yellow"}


def table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def date(value):
    value = (value or "").strip(" ")
    for pattern, form in ((r"\d{1,2}\.\d{1,2}\.\d{4}", "%d.%m.%Y"), (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
                          (r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y"), (r"\d{1,2}-[A-Za-z]{3}-\d{4}", "%d-%b-%Y")):
        if re.fullmatch(pattern, value):
            try:
                return dt.datetime.strptime(value, form).date()
            except ValueError:
                return None
    return None


def snapshots(base, name):
    """Sheet to run time to row number to cells."""
    out = defaultdict(dict)
    for r in table(base, name):
        rows = {int(float(e["_row_number"])): {k: v for k, v in e.items() if k != "_row_number"} for e in json.loads(r["content"])}
        out[r["manuf"], r["sheet_name"]][r["created_at"]] = rows
    return out


def owners_of(base):
    best = {}
    for o in sorted(table(base, "project_owners"), key=lambda o: o["owner"], reverse=True):
        if o["project"] not in best or o["assigned_at"] >= best[o["project"]]["assigned_at"]:
            best[o["project"]] = o
    return {p: o["owner"] for p, o in best.items()}


def latest_with_colors(base):
    colors = snapshots(base, "schedule_colors")
    for sheet, runs in snapshots(base, "schedule_values").items():
        now = max(runs)
        shades = colors[sheet].get(now, {})
        for row_no, cells in runs[now].items():
            if row_no in shades:
                yield sheet, now, row_no, cells, {k: NAMES.get((v or "").strip(" ").lower()) for k, v in shades[row_no].items()}


@pytest.fixture(params=["medium", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_overdue_milestones(spark, base):
    stages = {s["stage_name"]: s["stage_name_ru"] for s in table(base, "project_stages")}
    owners, want = owners_of(base), set()
    for sheet, now, row_no, cells, shades in latest_with_colors(base):
        if now <= AS_OF - dt.timedelta(days=1) or cells.get("status") == "Finished":
            continue
        project = re.match(r"P[0-9]+", sheet[1])
        for key, value in cells.items():
            due = date(value)
            if key in stages and due and due < AS_OF.date() and shades.get(key) in ("white", "yellow"):
                item = cells.get("po_item")
                late = (AS_OF.date() - due).days
                want.add((*sheet, row_no, item and item.replace(",", "."), key, stages[key], due, late, project and owners.get(project[0])))
    got = milestones.overdue_milestones(spark, base).collect()
    assert len(got) == len(want) > 0 and set(map(tuple, got)) == want


def test_process_lead_times(spark, base):
    days = defaultdict(list)
    for sheet, _, _, cells, shades in latest_with_colors(base):
        for process, start, end in PROCESS_PAIRS:
            a, b = date(cells.get(start)), date(cells.get(end))
            if shades.get(start) == shades.get(end) == "green" and a and b and b >= a:
                days[sheet[0], process].append((b - a).days)
    want = {(*k, len(v), min(v), float(statistics.median(v)), max(v)) for k, v in days.items()}
    assert set(map(tuple, milestones.process_lead_times(spark, base).collect())) == want and want


def test_delivery_date_drift(spark, base):
    want = set()
    for sheet, runs in snapshots(base, "schedule_values").items():
        promised = defaultdict(list)
        for _, rows in sorted(runs.items()):
            dates = defaultdict(list)
            for cells in rows.values():
                if cells.get("po_item") and date(cells.get("shipment_date")):
                    dates[cells["po_item"].replace(",", ".")].append(date(cells["shipment_date"]))
            for item, held in dates.items():
                promised[item].append(max(held))
        for item, p in promised.items():
            want.add((*sheet, item, p[0], p[-1], sum(a != b for a, b in zip(p, p[1:])), (p[-1] - p[0]).days))
    got = milestones.delivery_date_drift(spark, base).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want) > 0
