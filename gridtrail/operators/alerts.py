"""Slip alerts: who is told about which slipped milestones of a day.

The day's slips are a filtered slice of the change log; they meet the
owner table (one current row per project) and the milestone dimension on
equality keys.  Ranking inside an item uses a window whose rank filter
Spark turns into a per-task top-k before the shuffle, and the "more than
five" flag comes from a separate grouped count, so no group is buffered
whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import project_of_sheet

SHOWN_PER_ITEM = 5
# Addresses copied on every slip alert.
COPY_LIST = ["planning@plant-works.example"]


def current_owners(owners: DataFrame) -> DataFrame:
    """One row per project: the owner and email of the latest assignment, of equally late ones the smallest name."""
    order = F.struct(-F.unix_micros(F.col("assigned_at").cast("timestamp")), "owner")
    return owners.groupBy("project").agg(
        F.min_by(F.struct("owner", "email", "assigned_at"), order).alias("o")
    ).select("project", "o.owner", "o.email", "o.assigned_at")


def day_slips(slips: DataFrame, owners: DataFrame, stages: DataFrame, day) -> DataFrame:
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    s = slips.where(F.to_date("created_at") == F.lit(d))
    s = s.withColumn("project", project_of_sheet(F.col("sheet_name")))
    st = stages.select(F.col("stage_name").alias("key"), "stage_name_ru").dropDuplicates(["key"])
    s = s.join(st, on="key").join(current_owners(owners), on="project")
    return s.withColumn("project_manuf", F.concat("project", F.lit(" - "), "manuf"))


ORDER = ["old_date", "key", "new_date", "created_at", "row_no"]


def first_slips(slips: DataFrame) -> DataFrame:
    group = ["project_manuf", "po_item"]
    w = Window.partitionBy(*group).orderBy(*ORDER)
    ranked = slips.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= SHOWN_PER_ITEM)
    counts = slips.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    # null po_item groups join with a null-safe key
    out = ranked.join(counts, on=[ranked[c].eqNullSafe(counts[c]) for c in group]).select(
        *[ranked[c] for c in ranked.columns], (F.col("_n") > SHOWN_PER_ITEM).alias("more")
    )
    return out.select(
        "owner", "project_manuf", "po_item", F.col("rank").cast("int").alias("rank"), "key", "stage_name_ru",
        "old_date", "new_date", "more",
    )


def digest(slips: DataFrame, shown: DataFrame) -> DataFrame:
    per_owner = slips.groupBy("owner").agg(
        F.count(F.lit(1)).alias("slips"),
        F.max_by("email", "assigned_at").alias("email"),
        F.collect_set("project_manuf").alias("projects"),
    )
    n_shown = shown.groupBy("owner").agg(F.count(F.lit(1)).alias("shown"))
    sort_lower = F.transform(
        F.array_sort(F.transform("projects", lambda p: F.struct(F.lower(p).alias("k"), p.alias("p")))), lambda s: s["p"]
    )
    return per_owner.join(n_shown, on="owner", how="left").select(
        "owner", "email", F.col("slips").cast("long").alias("slips"),
        F.coalesce("shown", F.lit(0)).cast("long").alias("shown"), sort_lower.alias("projects"),
    )


def recipients(digest_rows: DataFrame, copy_list=COPY_LIST) -> DataFrame:
    spark = digest_rows.sparkSession
    cc = spark.createDataFrame([(e,) for e in copy_list], "email string")
    return digest_rows.where(F.col("email").isNotNull()).select("email").unionByName(cc).distinct()


def _escape(c: Column) -> Column:
    for raw, esc in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        c = F.replace(c, F.lit(raw), F.lit(esc))
    return c


def messages(shown: DataFrame, digest_rows: DataFrame) -> DataFrame:
    """One HTML message per owner listing the shown slips by project and item.

    Every text taken from the data is escaped.  Lines sort by lower-cased
    project and item, then rank.
    """
    line = F.concat(
        _escape(F.col("project_manuf")), F.lit(" | item "), _escape(F.coalesce("po_item", F.lit(""))), F.lit(" | "),
        _escape(F.coalesce("stage_name_ru", F.col("key"))), F.lit(": "), F.col("old_date").cast("string"),
        F.lit(" &rarr; "), F.col("new_date").cast("string"),
    )
    keyed = shown.select(
        "owner",
        F.struct(
            F.lower("project_manuf").alias("p"), F.lower(F.coalesce("po_item", F.lit(""))).alias("i"),
            F.col("rank").alias("r"), line.alias("line"),
        ).alias("l"),
    )
    bodies = keyed.groupBy("owner").agg(F.array_sort(F.collect_list("l")).alias("ls")).select(
        "owner",
        F.concat(
            F.lit("<ul><li>"), F.array_join(F.transform("ls", lambda x: x["line"]), "</li><li>"), F.lit("</li></ul>")
        ).alias("body"),
    )
    return digest_rows.join(bodies, on="owner", how="left").select("owner", "email", "slips", "shown", "body")


def resolve_owners(values: DataFrame, owners: DataFrame, manufacturers: DataFrame) -> DataFrame:
    sheets = values.select("manuf", "sheet_name").distinct()
    m = manufacturers.select(F.col("name").alias("manuf"), "short_name")
    s = sheets.join(F.broadcast(m), on="manuf", how="left")
    base = F.trim(F.substring_index(F.col("sheet_name"), "(", 1))
    s = s.withColumn("base_", base).withColumn("last_", F.substring_index("base_", "-", -1))
    small = F.coalesce(F.col("last_").rlike(r"^[0-9]+\z") & (F.col("last_").try_cast("decimal(38,0)") < 10), F.lit(False))
    head = F.expr("substring(base_, 1, length(base_) - length(last_) - 1)")
    code = F.when(small & F.col("base_").contains("-"), F.concat(head, F.lit("-"), "short_name", F.lit("-"), "last_")).otherwise(
        F.concat("base_", F.lit("-"), "short_name")
    )
    s = s.select("manuf", "sheet_name", project_of_sheet(F.col("sheet_name")).alias("project"), code.alias("project_code"))
    j = s.join(current_owners(owners).drop("assigned_at"), on="project", how="left")
    status = F.when(F.col("owner").isNull(), "no_owner").when(F.col("email").isNull(), "no_email").otherwise("ok")
    return j.select("manuf", "sheet_name", "project", "project_code", "owner", "email", status.alias("status"))


def shift_digest(shifts: DataFrame, owners: DataFrame) -> DataFrame:
    """One row per manufacturer with a day's date shifts, nested by responsible engineer and purchase order.

    ``shifts`` has the rows of ``shift_register`` with ``po_no`` and ``readiness_to_res_inspection``.
    ``engineers`` holds each engineer (null where the project has none) with ``orders``, each of which has its
    lines numbered from 1 in the order of run time, row and key.  ``record_ids`` names the shifts covered.
    A row is one message and no larger than the day's shifts of one manufacturer.
    """
    record = F.concat_ws("/", "sheet_name", F.date_format("created_at", "yyyy-MM-dd HH:mm:ss"), "row_no", "key")
    lines = shifts.join(current_owners(owners).select("project", "owner"), on="project", how="left").select(
        "manuf", "owner", "po_no",
        F.struct(
            "created_at", "row_no", "key", record.alias("record_id"),
            F.replace("po_item", F.lit(","), F.lit(".")).alias("item"), "days",
            F.coalesce("stage_name_ru", "key").alias("stage"), F.col("readiness_to_res_inspection").alias("inspection"),
        ).alias("line"),
    )
    numbered = F.transform(
        F.sort_array(F.collect_list("line")),
        lambda x, i: F.struct((i + 1).alias("no"), x["item"].alias("item"), x["days"].alias("days"), x["stage"].alias("stage"), x["inspection"].alias("inspection")),
    )
    orders = lines.groupBy("manuf", "owner", "po_no").agg(numbered.alias("lines"), F.collect_list("line.record_id").alias("ids"))
    engineers = orders.groupBy("manuf", "owner").agg(
        F.sort_array(F.collect_list(F.struct("po_no", "lines"))).alias("orders"), F.flatten(F.collect_list("ids")).alias("ids")
    )
    return engineers.groupBy("manuf").agg(
        F.sort_array(F.collect_list(F.struct(F.col("owner").alias("engineer"), "orders"))).alias("engineers"),
        F.sort_array(F.flatten(F.collect_list("ids"))).alias("record_ids"),
    )
