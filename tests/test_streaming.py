"""The slip watch over arriving files: restarts, late rows and replayed batches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gridtrail.plans import history
from gridtrail.streaming import slips
from gridtrail.streaming.slips import SlipWatch, snapshot_stream


def _land(spark, rows, folder, part):
    rows.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"part{part}"))


def test_watch_equals_batch_slips_across_restarts(spark, medium, tmp_path):
    values = spark.read.parquet(os.path.join(medium, "schedule_values.parquet"))
    cut1, cut2 = "2026-01-20", "2026-02-02"
    landing = str(tmp_path / "landing")
    # The newest rows land first and two older slices arrive later, so every later file holds late snapshots.
    _land(spark, values.where(F.col("created_at") >= F.lit(cut2)), landing, 0)
    watch = SlipWatch(spark, str(tmp_path / "watch"))
    watch.run(snapshot_stream(spark, landing + "/*")).awaitTermination()
    _land(spark, values.where(F.col("created_at") < F.lit(cut1)), landing, 1)
    _land(spark, values.where((F.col("created_at") >= F.lit(cut1)) & (F.col("created_at") < F.lit(cut2))), landing, 2)
    restarted = SlipWatch(spark, str(tmp_path / "watch"))
    restarted.run(snapshot_stream(spark, landing + "/*")).awaitTermination()
    got = restarted.result()
    want = history.date_slips(spark, medium)
    cols = want.columns
    assert got.count() == want.count() > 0
    assert got.select(*cols).exceptAll(want).count() == 0


def test_replayed_batch_changes_nothing(spark, small, tmp_path):
    values = spark.read.parquet(os.path.join(small, "schedule_values.parquet"))
    watch = SlipWatch(spark, str(tmp_path / "watch"))
    watch.process(values, 0)
    first = sorted(map(tuple, watch.result().collect()))
    watch.process(values, 0)
    assert sorted(map(tuple, watch.result().collect())) == first
    assert len(first) == history.date_slips(spark, small).count()


def test_stored_contents_are_not_shuffled_to_pick_sheets(spark, small, tmp_path, monkeypatch):
    values = spark.read.parquet(os.path.join(small, "schedule_values.parquet"))
    compared, compare = [], slips.pair_slips

    def seen(history, pairs):
        compared.append(history._jdf.queryExecution().executedPlan().toString())
        return compare(history, pairs)

    monkeypatch.setattr(slips, "pair_slips", seen)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        SlipWatch(spark, str(tmp_path / "watch")).process(values, 0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert compared and not any("Exchange" in plan for plan in compared)


def test_contents_are_read_from_the_batches_that_hold_them(spark, tmp_path, monkeypatch):
    compared, compare = [], slips.pair_slips

    def seen(history, pairs):
        files = [r[0] for r in history.select(F.input_file_name()).distinct().collect()]
        compared.append(sorted({file.split("batch=")[1].split("/")[0] for file in files}))
        return compare(history, pairs)

    monkeypatch.setattr(slips, "pair_slips", seen)
    watch = SlipWatch(spark, str(tmp_path / "watch"))
    # Days of one made-up sheet: the third day comes late, the second one is stored twice, one row names no sheet.
    for batch, days in enumerate([[1], [2], [4], [2, 3], [5]]):
        rows = [(f"2026-01-0{d}", "M", "P1", f'[{{"_row_number": 1, "po_item": "1.1", "shipment_date": "2026-03-0{d}"}}]') for d in days]
        rows.append((f"2026-01-0{batch + 1}", "M", None, "[]"))
        table = spark.createDataFrame(rows, "created_at string, manuf string, sheet_name string, content string")
        watch.process(table.withColumn("created_at", F.to_timestamp("created_at")), batch)
    # The late day adds two pairs and parts the one of days 2 and 4.
    assert compared == [["0", "1"], ["1", "2"], ["1", "2", "3"], ["1", "2"], ["2", "4"]]
    assert sorted((r.created_at.day, r.days) for r in watch.result().collect()) == [(2, 1), (3, 1), (4, 1), (5, 1)]
