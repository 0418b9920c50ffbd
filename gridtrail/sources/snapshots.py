"""The snapshot history: one stored JSON document per sheet and run.

``content`` is a JSON array with one object per sheet row.  Each object has
``_row_number`` (a JSON number) and one text value per column.  Parsing uses
``from_json`` with an open ``map<string,string>`` element so sheets with
different key sets share one schema; numbers are read as their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SNAPSHOT_KEY = ["manuf", "sheet_name", "created_at"]
SHEET_KEY = ["manuf", "sheet_name"]
ROW_NUMBER_KEY = "_row_number"
CONTENT_SCHEMA = "array<map<string,string>>"


def parsed_content(content: Column) -> Column:
    return F.from_json(content, CONTENT_SCHEMA)


# Largest number of repeated snapshot keys shipped to every task; beyond it
# the whole history is de-duplicated by one aggregate over the key.
MAX_BROADCAST_REPEATS = 500_000


def _same_key(left: DataFrame, right: DataFrame) -> Column:
    cond = None
    for k in SNAPSHOT_KEY:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def distinct_snapshots(history: DataFrame) -> DataFrame:
    """One row per (created_at, manuf, sheet_name).

    Rows equal on those three are exact copies (retried inserts), so any one
    of them stands for all.  Copies are found from the key columns alone (a
    scan that skips the content and a key-only aggregate).  When there are
    none, the history is returned as it is; otherwise only the rows of
    repeated keys go through the de-duplicating aggregate (which combines a
    hot group of copies map-side), and all other rows keep their place with
    no shuffle of their content.  The repeated keys are broadcast only under
    ``MAX_BROADCAST_REPEATS``; above that, one aggregate de-duplicates all.
    """
    repeated = (
        history.select(*SNAPSHOT_KEY)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select(*SNAPSHOT_KEY)
    )
    n = repeated.count()
    if n == 0:
        return history
    if n > MAX_BROADCAST_REPEATS:
        return history.dropDuplicates(SNAPSHOT_KEY)
    rep = F.broadcast(repeated)
    single = history.join(rep, on=_same_key(history, rep), how="left_anti")
    copies = history.join(rep, on=_same_key(history, rep), how="left_semi").dropDuplicates(SNAPSHOT_KEY)
    return single.unionByName(copies)


def snapshot_rows(history: DataFrame, keep_content_order: bool = False) -> DataFrame:
    """Unnest snapshots into one row per sheet row.

    Output: manuf, sheet_name, created_at, row_no (int), vals map without
    ``_row_number``.  Exact repeated snapshots are counted once.
    """
    snaps = distinct_snapshots(history)
    exploded = snaps.select(
        *SNAPSHOT_KEY,
        F.posexplode(parsed_content(F.col("content"))).alias("pos", "obj"),
    )
    out = exploded.select(
        *SNAPSHOT_KEY,
        F.col("obj")[ROW_NUMBER_KEY].cast("double").cast("int").alias("row_no"),
        F.map_filter("obj", lambda k, v: k != F.lit(ROW_NUMBER_KEY)).alias("vals"),
        *([F.col("pos")] if keep_content_order else []),
    )
    return out
