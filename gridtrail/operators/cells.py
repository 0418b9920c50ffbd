"""Row and cell views of the snapshot history.

Values and colours of one run are joined at snapshot grain, as stored text, so
no cell-level shuffle is needed.  Inside a snapshot pair, rows are matched by
``_row_number`` and keys by map lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.snapshots import (
    CONTENT_SCHEMA,
    ROW_NUMBER_KEY,
    SNAPSHOT_KEY,
    distinct_snapshots,
)


def _row_no(e: Column) -> Column:
    return e[ROW_NUMBER_KEY].cast("double").cast("int")


def _without_row_number(e: Column) -> Column:
    return F.map_filter(e, lambda k, v: k != F.lit(ROW_NUMBER_KEY))


def rows_by_number(content: Column) -> Column:
    """map<row_no, map<key,value>> of one snapshot's JSON content."""
    elements = F.from_json(content, CONTENT_SCHEMA)
    return F.map_from_entries(
        F.transform(F.filter(elements, lambda e: _row_no(e).isNotNull()), lambda e: F.struct(_row_no(e), _without_row_number(e)))
    )


def cell_values(history: DataFrame) -> DataFrame:
    """One row per stored cell: created_at, manuf, sheet_name, row_no, key, value."""
    snaps = distinct_snapshots(history)
    rows = snaps.select(*SNAPSHOT_KEY, F.explode(F.from_json("content", CONTENT_SCHEMA)).alias("obj"))
    rows = rows.select(*SNAPSHOT_KEY, _row_no(F.col("obj")).alias("row_no"), _without_row_number(F.col("obj")).alias("vals"))
    return rows.select(
        "created_at", "manuf", "sheet_name", "row_no", F.explode("vals").alias("key", "value")
    )


def sheet_rows(history: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per (snapshot, row_no): the row's values without ``_row_number``.

    Exact repeats of a snapshot are removed at row grain, keyed by
    (snapshot, row_no); joins on the same key then reuse that partitioning.
    Without ``distinct`` they stay, and nothing is shuffled.
    """
    rows = history.select(*SNAPSHOT_KEY, F.explode(F.from_json("content", CONTENT_SCHEMA)).alias("obj"))
    rows = rows.select(*SNAPSHOT_KEY, _row_no(F.col("obj")).alias("row_no"), _without_row_number(F.col("obj")).alias("vals"))
    return rows.dropDuplicates([*SNAPSHOT_KEY, "row_no"]) if distinct else rows


def schedule_cells(values: DataFrame, colors: DataFrame, exclude=("comments",)) -> DataFrame:
    """Each stored value with its stored colour (inner match on row and key).

    Values and colours of one snapshot meet as stored text, which is several
    times smaller than its parsed rows.  They are parsed after the join, one
    snapshot at a time, and rows are matched by their number in place.
    """
    both = distinct_snapshots(values).select(*SNAPSHOT_KEY, "content").join(
        distinct_snapshots(colors).select(*SNAPSHOT_KEY, F.col("content").alias("colors")), on=SNAPSHOT_KEY
    )
    parsed = both.select(*SNAPSHOT_KEY, *[F.from_json(text, CONTENT_SCHEMA).alias(side) for text, side in (("content", "v"), ("colors", "c"))])
    numbered = parsed.select("*", F.transform("v", _row_no).alias("v_no"), F.transform("c", _row_no).alias("c_no"))

    def colored(row: Column, i: Column) -> Column:
        no = F.get("v_no", i)
        # Of rows that repeat a number the first one counts.
        color_row = F.when(F.array_position("v_no", no) == i + 1, F.get("c", (F.array_position("c_no", no) - 1).cast("int")))
        return F.struct(no.alias("row_no"), _without_row_number(row).alias("vals"), color_row.alias("crow"))

    rows = numbered.select(*SNAPSHOT_KEY, F.inline(F.transform("v", colored))).where("crow IS NOT NULL")
    cells = rows.select(
        *SNAPSHOT_KEY, "row_no", F.col("vals")["po_item"].alias("po_item"), "crow",
        F.explode("vals").alias("key", "value"),
    )
    if exclude:
        cells = cells.where(~F.col("key").isin(list(exclude)))
    cells = cells.where(F.map_contains_key("crow", F.col("key")))
    return cells.select(
        "created_at", "manuf", "sheet_name", "row_no", "po_item", "key", "value",
        F.col("crow")[F.col("key")].alias("color"),
    )


def _row_keys(snapshots: DataFrame, side: str) -> DataFrame:
    """The column names of each sheet row, as the array ``side``."""
    element = snapshots.select(*SNAPSHOT_KEY, F.explode(F.from_json("content", CONTENT_SCHEMA)).alias("e"))
    return element.select(*SNAPSHOT_KEY, _row_no(F.col("e")).alias("row_no"), F.map_keys(_without_row_number(F.col("e"))).alias(side))


def align_values_colors(values: DataFrame, colors: DataFrame) -> DataFrame:
    """Per snapshot in either layer: presence, sizes and unmatched cells.

    The layers are compared row by row: only the column names of rows with
    the same number meet, and the differences are summed per snapshot.
    """
    v, c = distinct_snapshots(values), distinct_snapshots(colors)
    size = F.json_array_length("content").cast("int")
    none = F.lit(None).cast("int")
    layers = v.select(*SNAPSHOT_KEY, F.lit(True).alias("v"), F.lit(False).alias("c"), size.alias("value_rows"), none.alias("color_rows"))
    layers = layers.union(c.select(*SNAPSHOT_KEY, F.lit(False), F.lit(True), none, size))
    presence = layers.groupBy(*SNAPSHOT_KEY).agg(
        F.max("v").alias("has_values"), F.max("c").alias("has_colors"), F.max("value_rows").alias("value_rows"), F.max("color_rows").alias("color_rows")
    )
    rows = _row_keys(v, "v").unionByName(_row_keys(c, "c"), allowMissingColumns=True)
    both = rows.groupBy(*SNAPSHOT_KEY, "row_no").agg(*[F.flatten(F.collect_list(s)).alias(s) for s in ("v", "c")])
    apart = F.size(F.array_except("v", "c")) + F.size(F.array_except("c", "v"))
    missing = both.groupBy(*SNAPSHOT_KEY).agg(F.sum(apart).alias("missing"))
    return presence.join(missing, on=SNAPSHOT_KEY, how="left").select(
        *SNAPSHOT_KEY, "has_values", "has_colors", "value_rows", "color_rows",
        F.when(F.col("has_values") & F.col("has_colors"), F.coalesce("missing", F.lit(0))).cast("long").alias("missing_cells"),
    )
