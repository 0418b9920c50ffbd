"""What changed between snapshots of a sheet.

Most runs store a sheet again unchanged.  Work narrows down in steps: a hash
of each snapshot's text finds the runs that changed a sheet, a hash of each
row finds the rows that differ there, and only the contents of those rows are
shuffled and compared cell by cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import YELLOW, parse_date, project_of_sheet
from ..session import checkpointed
from ..sources.snapshots import CONTENT_SCHEMA, ROW_NUMBER_KEY, SHEET_KEY, SNAPSHOT_KEY
from .cells import sheet_rows
from .snapshots import _ts, latest_snapshot_keys, restrict_to


def snapshot_pairs(history: DataFrame) -> DataFrame:
    """(manuf, sheet_name, created_at, prev_created_at) for every snapshot after a sheet's first.

    Only the snapshot keys take part: the window sorts timestamps, not content.
    """
    keys = history.select(*SNAPSHOT_KEY).distinct()
    w = Window.partitionBy(*SHEET_KEY).orderBy("created_at")
    return keys.select(*SNAPSHOT_KEY, F.lag("created_at").over(w).alias("prev_created_at")).where(
        F.col("prev_created_at").isNotNull()
    )


def _hashed(history: DataFrame) -> DataFrame:
    """Each snapshot with a hash of its text, and the run time and hash of the one before."""
    w = Window.partitionBy(*SHEET_KEY).orderBy("created_at")
    hashes = history.select(*SNAPSHOT_KEY, F.xxhash64("content").alias("hash")).groupBy(*SNAPSHOT_KEY).agg(F.min("hash").alias("hash"))
    return hashes.select(*SNAPSHOT_KEY, "hash", *[F.lag(c).over(w).alias(f"prev_{c}") for c in ("created_at", "hash")])


def sheet_versions(history: DataFrame) -> DataFrame:
    """The snapshots that stored a sheet for the first time or with another text than the run before."""
    return _hashed(history).where(~F.col("hash").eqNullSafe(F.col("prev_hash"))).select(*SNAPSHOT_KEY)


def changed_pairs(history: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """The consecutive pairs of ``snapshot_pairs`` whose stored text differs, or those among ``pairs``."""
    if pairs is not None:
        history = restrict_to(history, _both_sides(pairs))
    changed = _hashed(history).where(F.col("hash") != F.col("prev_hash")).select(*SNAPSHOT_KEY, "prev_created_at")
    return changed if pairs is None else changed.join(pairs, on=[*SNAPSHOT_KEY, "prev_created_at"], how="left_semi")


def _both_sides(pairs: DataFrame) -> DataFrame:
    """The snapshots that occur in ``pairs``, on either side."""
    earlier = pairs.select(*SHEET_KEY, F.col("prev_created_at").alias("created_at"))
    return pairs.select(*SNAPSHOT_KEY).unionByName(earlier).distinct()


def item_of(row: Column) -> Column:
    """The order item of a sheet row, with one spelling of its decimal sign; null where it names none."""
    item = F.replace(row["po_item"], F.lit(","), F.lit("."))
    return F.when(item != "", item)


def _row_hashes(rows: DataFrame, by_item: bool) -> tuple[DataFrame, list[str]]:
    """Per sheet row a hash of its cells, and the columns that name the same row in another snapshot."""
    cells = F.xxhash64(F.map_entries("vals"))  # keys in another order only cost a comparison later
    hashes = rows.select(*SNAPSHOT_KEY, "row_no", item_of(F.col("vals")).alias("item"), cells.alias("hash"))
    hashes = hashes.dropDuplicates([*SNAPSHOT_KEY, "row_no"])
    if not by_item:
        return hashes, ["row_no"]
    w = Window.partitionBy(*SNAPSHOT_KEY, "item").orderBy("row_no")
    return hashes.where(F.col("item").isNotNull()).withColumn("nth", F.row_number().over(w)), ["item", "nth"]


def changed_rows(rows: DataFrame, pairs: DataFrame, by_item: bool = False) -> DataFrame:
    """The rows that differ between the snapshots of ``pairs``: the pair's key, ``row_no`` and ``prev_row_no``.

    Only hashes are shuffled.  Rows are the same by number or, with ``by_item``, by order item;
    the n-th row of an item then matches its n-th row in the other snapshot.
    """
    hashes, same = _row_hashes(rows, by_item)
    old = hashes.select(
        *SHEET_KEY, F.col("created_at").alias("prev_created_at"), *[F.col(c).alias(f"same_{c}") for c in same],
        F.col("row_no").alias("prev_row_no"), F.col("hash").alias("prev_hash"),
    )
    new = hashes.join(pairs, on=SNAPSHOT_KEY).withColumns({f"same_{c}": F.col(c) for c in same})
    both = new.join(old, on=[*SHEET_KEY, "prev_created_at", *[f"same_{c}" for c in same]])
    return both.where(F.col("hash") != F.col("prev_hash")).select(*SNAPSHOT_KEY, "prev_created_at", "row_no", "prev_row_no")


def cell_change_log(
    history: DataFrame, pairs: DataFrame | None = None, by_item: bool = False, fields: tuple[str, ...] = ()
) -> DataFrame:
    """Every cell whose value differs from the same row and key one snapshot earlier.

    Rows match on row number or, with ``by_item``, on order item, so that a row inserted above causes
    no changes (see ``changed_rows``); rows without a partner give nothing.  Keys present in only one
    of the rows are ignored, so a renamed key is not a change.  Item, quantity and codes come from
    the newer row, as do the cells named in ``fields``.  ``pairs`` limits the result to given
    (snapshot, previous snapshot) pairs.
    """
    pairs = checkpointed(changed_pairs(history, pairs))
    rows = sheet_rows(restrict_to(history, _both_sides(pairs)), distinct=False)
    moved = checkpointed(changed_rows(rows, pairs, by_item))

    row_key = [*SNAPSHOT_KEY, "row_no"]
    earlier = moved.select(*SHEET_KEY, F.col("prev_created_at").alias("created_at"), F.col("prev_row_no").alias("row_no"))
    contents = restrict_to(rows, moved.select(*row_key).unionByName(earlier).distinct(), on=row_key).dropDuplicates(row_key)
    old = contents.select(
        *SHEET_KEY, F.col("created_at").alias("prev_created_at"), F.col("row_no").alias("prev_row_no"), F.col("vals").alias("old")
    )
    changed = moved.join(contents.withColumnRenamed("vals", "new"), on=row_key).join(old, on=[*SHEET_KEY, "prev_created_at", "prev_row_no"])
    differs = F.filter(
        F.map_keys("new"), lambda k: F.map_contains_key(F.col("old"), k) & ~F.col("new")[k].eqNullSafe(F.col("old")[k])
    )
    changed = changed.withColumn("key", F.explode(differs))
    qty = F.coalesce(F.col("new")["qty_of_valves"], F.col("new")["qty_of_pumps"])
    return changed.select(
        "created_at",
        "prev_created_at",
        "manuf",
        "sheet_name",
        "row_no",
        *(["prev_row_no"] if by_item else []),
        project_of_sheet(F.col("sheet_name")).alias("project"),
        F.col("new")["po_item"].alias("po_item"),
        qty.alias("qty"),
        F.col("new")["kks"].alias("kks"),
        *[F.col("new")[f].alias(f) for f in fields],
        "key",
        F.col("old")[F.col("key")].alias("old_value"),
        F.col("new")[F.col("key")].alias("new_value"),
    )


def dated_changes(changes: DataFrame) -> DataFrame:
    """Changes whose old and new values both parse as dates, with those dates."""
    return (
        changes.withColumns({"old_date": parse_date(F.col("old_value")), "new_date": parse_date(F.col("new_value"))})
        .where(F.col("old_date").isNotNull() & F.col("new_date").isNotNull())
        .withColumn("days", F.datediff("new_date", "old_date"))
    )


def date_slips(changes: DataFrame) -> DataFrame:
    """Milestone dates that moved later."""
    d = dated_changes(changes).where(F.col("days") > 0)
    return d.select(
        "created_at",
        "manuf",
        "sheet_name",
        "row_no",
        F.regexp_replace("po_item", ",", ".").alias("po_item"),
        "key",
        "old_date",
        "new_date",
        F.col("days").cast("int").alias("days"),
    )


def shift_register(changes: DataFrame, stages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Date shifts in either direction with process names of the key.

    ``stages`` is the fixed milestone dimension; the planner broadcasts it
    from its file statistics.  ``keep`` names further columns of ``changes`` to return.
    """
    d = dated_changes(changes).where(F.col("days") != 0)
    st = stages.select(F.col("stage_name").alias("key"), "stage_name_ru", "process_en", "process_ru")
    d = d.join(st, on="key", how="left")
    return d.select(
        "created_at",
        "manuf",
        "sheet_name",
        "row_no",
        "project",
        F.concat(F.coalesce("project", F.lit("")), F.lit(" - "), "manuf").alias("project_manuf"),
        "po_item",
        "qty",
        "kks",
        "key",
        "stage_name_ru",
        "process_en",
        "process_ru",
        "old_date",
        "new_date",
        F.col("days").cast("int").alias("days"),
        *keep,
    )


def ordered_fingerprint(content: Column) -> Column:
    """Hash of a snapshot's rows in array order, key order inside a row ignored."""
    elements = F.from_json(content, CONTENT_SCHEMA)
    return F.sha2(F.to_json(F.transform(elements, lambda e: F.array_sort(F.map_entries(e)))), 256)


def sheet_last_change(history: DataFrame) -> DataFrame:
    """Per sheet: the newest run whose values differ from the run before, and how many runs did."""
    fp = (
        history.select(*SNAPSHOT_KEY, ordered_fingerprint(F.col("content")).alias("fp"))
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.first("fp").alias("fp"))
    )
    w = Window.partitionBy(*SHEET_KEY).orderBy("created_at")
    prev = F.lag("fp").over(w)
    flagged = fp.select(*SNAPSHOT_KEY, (prev.isNotNull() & (prev != F.col("fp"))).alias("changed"))
    return (
        flagged.where("changed")
        .groupBy(*SHEET_KEY)
        .agg(F.max("created_at").alias("last_changed_at"), F.count(F.lit(1)).alias("changes"))
    )


def _live_row_changed(cur_v, cur_c, base_v, base_c) -> Column:
    """Within one row pair: a value differs, or a colour differs and is not yellow now."""

    def differs(k):
        value_diff = ~cur_v[k].eqNullSafe(base_v[k])
        color_diff = (
            cur_c.isNotNull()
            & base_c.isNotNull()
            & cur_c[k].isNotNull()
            & base_c[k].isNotNull()
            & (cur_c[k] != base_c[k])
            & (cur_c[k] != F.lit(YELLOW))
        )
        return value_diff | F.coalesce(color_diff, F.lit(False))

    keys = F.filter(
        F.map_keys(cur_v),
        lambda k: (k != F.lit("comments")) & (k != F.lit(ROW_NUMBER_KEY)) & F.map_contains_key(base_v, k),
    )
    return F.exists(keys, differs)


# A sheet is compared with its newest snapshot from before this many days.
BASELINE_DAYS = 14


def current_and_baseline_keys(history: DataFrame, as_of, baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """The keys of each sheet's newest snapshot and of its newest one before ``as_of - baseline_days``."""
    cutoff = _ts(as_of) - F.expr(f"INTERVAL {int(baseline_days)} DAYS")
    earlier = F.when(F.col("created_at") < cutoff, F.col("created_at"))
    newest = history.groupBy(*SHEET_KEY).agg(F.array(F.max("created_at"), F.max(earlier)).alias("times"))
    return newest.select(*SHEET_KEY, F.explode(F.array_distinct("times")).alias("created_at"))


def changed_sheets(values: DataFrame, colors: DataFrame, as_of, baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """Latest snapshot against the newest one before ``as_of - baseline_days``.

    Only the current and baseline snapshots are read in full.  Their rows
    (values and colours) are joined on (sheet, row_no); rows whose status
    is exactly ``Live`` in both compare.
    """
    cur = latest_snapshot_keys(values).select(*SHEET_KEY, F.col("created_at").alias("current_at"))
    cutoff = _ts(as_of) - F.expr(f"INTERVAL {int(baseline_days)} DAYS")
    base = latest_snapshot_keys(values.where(F.col("created_at") < cutoff)).select(
        *SHEET_KEY, F.col("created_at").alias("baseline_at")
    )
    pairs = cur.join(base, on=SHEET_KEY)
    # Only the two snapshots of each sheet are read in full: current and baseline.
    wanted = pairs.select(*SHEET_KEY, F.col("current_at").alias("created_at")).unionByName(
        pairs.select(*SHEET_KEY, F.col("baseline_at").alias("created_at"))
    )
    v = sheet_rows(restrict_to(values, wanted))
    c = sheet_rows(restrict_to(colors, wanted))

    def side(src, at, name):
        return src.select(*SHEET_KEY, F.col("created_at").alias(at), "row_no", F.col("vals").alias(name))

    # Row-level joins on (sheet, run, row_no): each side is unnested once, nothing carries a whole snapshot.
    j = pairs.join(side(v, "current_at", "r_cur"), on=[*SHEET_KEY, "current_at"])
    j = j.join(side(v, "baseline_at", "r_base"), on=[*SHEET_KEY, "baseline_at", "row_no"], how="left")
    j = j.join(side(c, "current_at", "c_cur"), on=[*SHEET_KEY, "current_at", "row_no"], how="left")
    rows = j.join(side(c, "baseline_at", "c_base"), on=[*SHEET_KEY, "baseline_at", "row_no"], how="left")
    live = (F.col("r_cur")["status"] == "Live") & (F.col("r_base")["status"] == "Live")
    flagged = rows.select(
        *SHEET_KEY,
        "current_at",
        "baseline_at",
        F.coalesce(live, F.lit(False)).alias("live"),
        F.coalesce(
            live & _live_row_changed(F.col("r_cur"), F.col("c_cur"), F.col("r_base"), F.col("c_base")), F.lit(False)
        ).alias("row_changed"),
    )
    out = flagged.groupBy(*SHEET_KEY, "current_at", "baseline_at").agg(
        F.max("row_changed").alias("changed"), F.max("live").alias("any_live")
    )
    # Sheets whose current snapshot is empty still have a pair and are unchanged.
    out = pairs.join(out, on=[*SHEET_KEY, "current_at", "baseline_at"], how="left")
    return out.select(
        *SHEET_KEY,
        "current_at",
        "baseline_at",
        F.coalesce("changed", F.lit(False)).alias("changed"),
        F.coalesce("any_live", F.lit(False)).alias("any_live"),
    )


def stale_sheets(values: DataFrame, colors: DataFrame, manufacturers: DataFrame, as_of, fresh_days: int = 1) -> DataFrame:
    """Freshly captured sheets without a material change against their baseline."""
    latest = latest_snapshot_keys(values)
    fresh_cut = _ts(as_of) - F.expr(f"INTERVAL {int(fresh_days)} DAYS")
    layouts = manufacturers.select(F.col("name").alias("manuf"), "layout")
    cand = (
        latest.where(F.col("created_at") > fresh_cut)
        .join(layouts, on="manuf", how="left")
        .where(F.col("layout").isNull() | (F.col("layout") != "orders"))
        .select(*SHEET_KEY)
    )
    ch = changed_sheets(values, colors, as_of).select(*SHEET_KEY, "changed", F.lit(True).alias("has_baseline"))
    j = cand.join(ch, on=SHEET_KEY, how="left")
    return j.where(~F.coalesce("changed", F.lit(False))).select(
        *SHEET_KEY, F.coalesce("has_baseline", F.lit(False)).alias("has_baseline")
    )
