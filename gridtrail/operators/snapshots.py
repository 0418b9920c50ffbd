"""Snapshot-level operators: the index, latest and as-of snapshots.

These work on one row per stored snapshot and never unnest the JSON: the
size of a snapshot is ``json_array_length`` of its content, so the shuffles
carry only the sheet key, the run time and a few integers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.snapshots import (
    CONTENT_SCHEMA,
    ROW_NUMBER_KEY,
    SHEET_KEY,
    SNAPSHOT_KEY,
)


def _ts(value) -> F.Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def content_fingerprint(content: F.Column) -> F.Column:
    """A hash of a snapshot's values that ignores key order within a row.

    Rows are identified by their ``_row_number``; the canonical form is the
    array of (row_no, sorted key/value pairs), itself sorted.
    """
    elements = F.from_json(content, CONTENT_SCHEMA)
    canon = F.array_sort(
        F.transform(
            elements,
            lambda e: F.struct(
                e[ROW_NUMBER_KEY].cast("double").alias("row_no"),
                F.array_sort(F.map_entries(F.map_filter(e, lambda k, v: k != F.lit(ROW_NUMBER_KEY)))).alias("kv"),
            ),
        )
    )
    return F.sha2(F.to_json(canon), 256)


def snapshot_index(history: DataFrame) -> DataFrame:
    """One row per distinct snapshot with size, copy count and change flag.

    The fingerprint is computed before the aggregation so that only the key,
    two integers and a 64-character hash are shuffled, never the content.
    ``same_as_previous`` compares with the sheet's preceding snapshot.
    """
    per_row = history.select(
        *SNAPSHOT_KEY,
        F.json_array_length("content").cast("int").alias("n_rows"),
        content_fingerprint(F.col("content")).alias("fp"),
    )
    idx = per_row.groupBy(*SNAPSHOT_KEY).agg(
        F.first("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("copies"),
        F.first("fp").alias("fp"),
    )
    w = Window.partitionBy(*SHEET_KEY).orderBy("created_at")
    prev = F.lag("fp").over(w)
    return idx.select(
        "created_at",
        "manuf",
        "sheet_name",
        "n_rows",
        "copies",
        F.when(prev.isNull(), F.lit(None).cast("boolean")).otherwise(F.col("fp") == prev).alias("same_as_previous"),
        "fp",
    )


def latest_snapshot_keys(history: DataFrame, before=None) -> DataFrame:
    """Each sheet's newest snapshot key (optionally strictly before a cutoff).

    Only the three key columns are read, so the scan skips the content
    column entirely; a cutoff becomes a filter that reaches the scan.
    """
    keys = history.select(*SNAPSHOT_KEY)
    if before is not None:
        keys = keys.where(F.col("created_at") < _ts(before))
    return keys.groupBy(*SHEET_KEY).agg(F.max("created_at").alias("created_at"))


def with_sizes(history: DataFrame, keys: DataFrame) -> DataFrame:
    """``keys`` with n_rows, parsed from the content of those snapshots only."""
    sizes = (
        restrict_to(history, keys)
        .select(*SNAPSHOT_KEY, F.json_array_length("content").cast("int").alias("n_rows"))
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.max("n_rows").alias("n_rows"))
    )
    return keys.join(sizes, on=SNAPSHOT_KEY, how="left")


def latest_snapshots(history: DataFrame, as_of, fresh_days: int = 1) -> DataFrame:
    """Newest snapshot per sheet with ``fresh`` = newer than as_of - days."""
    latest = with_sizes(history, latest_snapshot_keys(history))
    cutoff = _ts(as_of) - F.expr(f"INTERVAL {int(fresh_days)} DAYS")
    return latest.select(
        "manuf",
        "sheet_name",
        "created_at",
        "n_rows",
        (F.col("created_at") > cutoff).alias("fresh"),
    )


def snapshot_as_of(history: DataFrame, cutoff) -> DataFrame:
    """Newest snapshot per sheet strictly before ``cutoff``."""
    keys = latest_snapshot_keys(history, before=cutoff)
    return with_sizes(history, keys).select("manuf", "sheet_name", "created_at", "n_rows")


# Largest number of keys shipped to every task for a semi-join (a few
# columns, well under 100 MB); above it the semi-join shuffles.
MAX_BROADCAST_KEYS = 500_000


def restrict_to(history: DataFrame, keys: DataFrame, on: list[str] = SNAPSHOT_KEY, null_safe: bool = False) -> DataFrame:
    """Rows of ``history`` whose key is in ``keys`` (a semi-join).

    ``keys`` has one row per sheet (or per chosen snapshot), which is far
    smaller than the history.  It is counted first - a key-only scan - and
    broadcast when it holds at most ``MAX_BROADCAST_KEYS`` rows, so the
    history's content is filtered in place instead of being shuffled.
    Beyond that bound the semi-join shuffles on the key.
    A key that holds a null matches nothing unless ``null_safe`` is set.
    """
    k = keys.select(*on)
    if k.count() <= MAX_BROADCAST_KEYS:
        k = F.broadcast(k)
    if null_safe:
        k = k.toDF(*[f"key_{c}" for c in on])
        on = [F.col(c).eqNullSafe(F.col(f"key_{c}")) for c in on]
    return history.join(k, on=on, how="left_semi")
