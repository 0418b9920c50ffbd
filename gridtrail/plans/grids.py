"""Ingest of fresh sheet exports into the values-and-colours history."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import grids as g
from ..session import checkpointed
from ..sources.files import exists
from ..sources.snapshots import SNAPSHOT_KEY
from ..sources.tables import read_table


def _in(spark, base):
    return read_table(spark, base, "sheet_grids"), read_table(spark, base, "manufacturers")


def select_project_sheets(spark: SparkSession, base: str) -> DataFrame:
    return g.select_project_sheets(*_in(spark, base)).drop("layout")


def locate_sheet_header(spark: SparkSession, base: str) -> DataFrame:
    return g.locate_header(*_in(spark, base))


def header_names(spark: SparkSession, base: str) -> DataFrame:
    return g.header_names(*_in(spark, base))


def decode_cell_colors(spark: SparkSession, base: str) -> DataFrame:
    return g.decode_cells(*_in(spark, base))


def expand_equipment_codes(spark: SparkSession, base: str) -> DataFrame:
    grids, manufs = _in(spark, base)
    loc, names = g.tab_layout(grids, manufs)
    return g.expanded_codes(g.decode_cells(grids, manufs, loc, names), names, manufs)


def ingest_schedule_grids(spark: SparkSession, base: str) -> DataFrame:
    return g.stored_cells(*_in(spark, base))


def ingest_run(spark: SparkSession, base: str, history: str) -> dict:
    """Append one run of sheet exports to the history under ``history``.

    Layout: ``schedule_values`` and ``schedule_colors`` (the stored JSON
    snapshots), ``rejected_tabs`` (tab and reason) and ``snapshot_index``
    (one row per committed snapshot).  Cells are computed once and
    checkpointed, both layers are appended from that copy, and the index
    is appended last: it is the commit mark.  A snapshot already in the
    index is skipped, so a rerun or a restart after a failure between
    the layers and the index adds no second copy to the index (a value
    layer written twice holds an exact repeat, which readers count once).
    """
    grids, manufs = _in(spark, base)
    index_path = os.path.join(history, "snapshot_index")
    cells = g.stored_cells(grids, manufs)
    if exists(spark, index_path):
        done = spark.read.parquet(index_path).select(*SNAPSHOT_KEY)
        cells = cells.join(done, on=SNAPSHOT_KEY, how="left_anti")
    cells = checkpointed(cells)
    values = g.snapshot_documents(cells, "value")
    colors = g.snapshot_documents(cells, "color")
    values.write.mode("append").parquet(os.path.join(history, "schedule_values"))
    colors.write.mode("append").parquet(os.path.join(history, "schedule_colors"))
    rejected_path = os.path.join(history, "rejected_tabs")
    rejected = g.rejected_tabs(grids, manufs)
    if exists(spark, rejected_path):
        recorded = spark.read.parquet(rejected_path).select(*rejected.columns)
        rejected = rejected.exceptAll(rejected.intersect(recorded))
    checkpointed(rejected.withColumn("recorded_at", F.current_timestamp())).write.mode("append").parquet(rejected_path)
    index = values.select(*SNAPSHOT_KEY, F.json_array_length("content").alias("n_rows"))
    index.write.mode("append").parquet(index_path)
    return {"snapshots": spark.read.parquet(index_path).count()}
