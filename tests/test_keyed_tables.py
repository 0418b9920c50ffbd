"""Upserts by key: no key is lost, supplied fields win, and only touched buckets are written."""

from __future__ import annotations

import os

import pytest

from gridtrail.sources.keyed import newest_buckets, read_keyed, upsert_keyed


def test_batches_merge_and_leave_other_buckets_alone(spark, tmp_path):
    table = "file://" + str(tmp_path / "codes")
    with pytest.raises(FileNotFoundError):
        read_keyed(spark, table)
    first = {f"k{i}": (f"a{i}", f"b{i}") for i in range(300)}
    upsert_keyed(spark, spark.createDataFrame([(k, *v) for k, v in first.items()], "k string, a string, b string"), "k", table, "v1", buckets=16)
    before = newest_buckets(spark, table)
    # The second batch shares one key, adds another, lacks column b and brings column c.
    upsert_keyed(spark, spark.createDataFrame([("k7", "new", 1), ("z", None, 2)], "k string, a string, c int"), "k", table, "v2")
    want = {k: (*v, None) for k, v in first.items()} | {"k7": ("new", "b7", 1), "z": (None, None, 2)}
    rows = read_keyed(spark, table).collect()
    assert len(rows) == len(want) and {r.k: (r.a, r.b, r.c) for r in rows} == want
    after = newest_buckets(spark, table)
    moved = {name for name in after if after[name] != before.get(name)}
    assert len(before) == 16 and 1 <= len(moved) <= 2
    # A version that never finished counts for nothing, and an empty batch changes nothing.
    os.makedirs(tmp_path / "codes" / "v3" / next(iter(after)))
    upsert_keyed(spark, spark.createDataFrame([], "k string, a string"), "k", table, "v4")
    assert newest_buckets(spark, table) == after
