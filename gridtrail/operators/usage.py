"""Material-usage reports from the PO and customer-supplied (CS) workbooks.

Workbook rows are cut into tables by locating the header row per request
(an aggregate) and reading cells by the header's column positions.
Matching a request's codes to workbook lines is a substring test.  It starts
from an index of the short pieces that each line's code text holds: a code is
looked up by its rarest piece, and only the lines found are searched for the
whole code.  The hits are stored once and serve every figure of a report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import expand_codes
from ..session import checkpointed

PO_ANCHOR = "KKS Code"
CS_ANCHOR = "HNS Code"
#: Characters of an indexed piece; less where a request names a shorter code.
PIECE_LENGTH = 6

# Month names as the contract documents print them: Russian genitive, English.
MONTHS_RU = ["января", "февраля", "марта", "апреля", "мая", "июня", "июля", "августа", "сентября", "октября", "ноября", "декабря"]
MONTHS_EN = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]


def _cut(rows: DataFrame, kind: str, anchor: str) -> DataFrame:
    """Rows of one workbook kind below its header, with the header cells alongside."""
    r = rows.where(F.col("kind") == kind).dropDuplicates(["kind", "request_id", "row_idx"])
    has_anchor = F.array_contains("cells", anchor)
    header = r.groupBy("request_id").agg(F.max_by("cells", F.when(has_anchor, F.col("row_idx"))).alias("header"),
                                         F.max(F.when(has_anchor, F.col("row_idx"))).alias("header_row"))
    header = header.where(F.col("header_row").isNotNull())
    return r.join(header, on="request_id").where(F.col("row_idx") > F.col("header_row"))


def _cell(name: str) -> Column:
    """The cell under header ``name`` (null when the column or the cell is absent)."""
    pos = F.array_position(F.col("header"), name)
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int")))


def po_code_table(workbooks: DataFrame) -> DataFrame:
    r = _cut(workbooks, "PO", PO_ANCHOR)
    code = _cell(PO_ANCHOR)
    kept = r.where(code.isNotNull() & (code != "-"))
    return kept.select(
        "request_id", F.col("row_idx").cast("int").alias("row_idx"), expand_codes(code).alias("kks"),
        _cell("Product type").alias("product_type"),
    )


def cs_parts_table(workbooks: DataFrame) -> DataFrame:
    r = _cut(workbooks, "CS", CS_ANCHOR).where(_cell(CS_ANCHOR).isNotNull())
    r = r.select(
        "request_id", "row_idx",
        _cell("Number").alias("number"), _cell("Equipment type").alias("eq_type"), _cell("Equipment").alias("eq"),
        _cell(CS_ANCHOR).alias("hns_code"), expand_codes(_cell("KKS")).alias("kks_own"), _cell("Project").alias("project_own"),
        _cell("Qty").alias("qty"), _cell("Price USD").alias("price_text"),
    )
    # Carry codes and projects down continuation rows, in row order of one request's workbook.
    w = Window.partitionBy("request_id").orderBy("row_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    price = F.when(F.trim("price_text").rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), F.trim("price_text").try_cast("decimal(18,2)"))
    return r.select(
        "request_id", F.col("row_idx").cast("int").alias("row_idx"), "number", "eq_type", "eq", "hns_code",
        F.last("kks_own", ignorenulls=True).over(w).alias("kks"),
        F.last("project_own", ignorenulls=True).over(w).alias("project"),
        "qty", price.cast("decimal(18,2)").alias("price_usd"),
    )


def request_codes(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id", F.posexplode(F.split(F.col("codes"), ", ")).alias("pos", "code")
    ).select("request_id", (F.col("pos") + 1).cast("int").alias("position"), "code")


def _pieces(text: str) -> Column:
    """The different pieces of ``size`` characters in a text; a shorter text is one piece."""
    text, size = F.col(text), F.col("size")
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.explode(F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, size)))).alias("piece")


def code_hits(requests: DataFrame, po: DataFrame, cs: DataFrame) -> DataFrame:
    """Each requested code's lines whose code text contains it: ``request_id, position, code, kind, row_idx``.

    ``kind`` is PO or CS.  The result is stored, so that all figures share one search.
    """
    codes = request_codes(requests)
    sizes = codes.groupBy("request_id").agg(F.least(F.min(F.length("code")), F.lit(PIECE_LENGTH)).alias("size"))
    lines = po.select(F.lit("PO").alias("kind"), "request_id", "row_idx", "kks").unionByName(
        cs.select(F.lit("CS").alias("kind"), "request_id", "row_idx", "kks")
    )
    lines = lines.where(F.col("kks").isNotNull()).join(sizes, on="request_id")
    index = lines.select("kind", "request_id", "row_idx", _pieces("kks"))
    held = index.groupBy("request_id", "piece").agg(F.count(F.lit(1)).alias("lines"))
    probes = codes.join(sizes, on="request_id").select("request_id", "position", "code", _pieces("code"))
    probes = probes.join(held, on=["request_id", "piece"], how="left").groupBy("request_id", "position", "code").agg(
        F.min_by("piece", F.coalesce("lines", F.lit(0))).alias("piece")
    )
    found = probes.join(index, on=["request_id", "piece"]).join(lines, on=["kind", "request_id", "row_idx"])
    return checkpointed(found.where(F.contains("kks", "code")).select("request_id", "position", "code", "kind", "row_idx"))


def code_matches(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """How many PO and CS lines mention each requested code, and whether that makes it acceptable."""
    count = [F.count(F.when(F.col("kind") == kind, 1)).alias(f"{kind.lower()}_matches") for kind in ("PO", "CS")]
    m = request_codes(requests).join(hits.groupBy("request_id", "position").agg(*count), on=["request_id", "position"], how="left")
    m = m.select(
        "request_id", "position", "code",
        F.coalesce("po_matches", F.lit(0)).cast("long").alias("po_matches"),
        F.coalesce("cs_matches", F.lit(0)).cast("long").alias("cs_matches"),
    ).withColumn("accepted", (F.col("po_matches") == 1) & (F.col("cs_matches") >= 1))
    # The list of one request comes from one text cell, so this window is bounded by that list.
    w = Window.partitionBy("request_id").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    code_no = F.sum(F.col("accepted").cast("int")).over(w)
    return m.withColumn("code_no", F.when(F.col("accepted"), code_no).cast("int"))


def _lines_hit(hits: DataFrame, kind: str, lines: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the lines that mention each code."""
    of_kind = hits.where(F.col("kind") == kind).select("request_id", "position", "row_idx")
    return of_kind.join(lines.select("request_id", "row_idx", *columns), on=["request_id", "row_idx"])


def usage_lines(matches: DataFrame, hits: DataFrame, po: DataFrame, cs: DataFrame) -> DataFrame:
    acc = matches.where("accepted").select("request_id", "position", "code", "code_no")
    po_line = _lines_hit(hits, "PO", po, "product_type").drop("row_idx")
    cs_lines = _lines_hit(hits, "CS", cs, "eq", "price_usd")
    j = acc.join(cs_lines, on=["request_id", "position"]).join(po_line, on=["request_id", "position"], how="left")
    price = F.col("price_usd").cast("decimal(18,2)")
    zero = F.lit(0).cast("decimal(18,2)")
    return j.select(
        "request_id", "code_no", "code", F.col("row_idx").cast("int").alias("cs_row_idx"), "product_type",
        F.col("eq").alias("material"), price.alias("price_usd"),
        F.lit(1).alias("received"), F.lit(1).alias("used"), F.lit(0).alias("balance"),
        price.alias("received_usd"), price.alias("used_usd"), zero.alias("balance_usd"),
    )


def usage_totals(requests: DataFrame, matches: DataFrame, lines: DataFrame, hits: DataFrame, po: DataFrame) -> DataFrame:
    acc = matches.where("accepted")
    per_req = acc.groupBy("request_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", "code"))), lambda s: s["code"]), ", ").alias("codes"),
        F.count(F.lit(1)).cast("int").alias("n_codes"),
    )
    po_line = _lines_hit(hits, "PO", po, "product_type").join(acc, on=["request_id", "position"], how="left_semi")
    types = po_line.where(F.col("product_type").isNotNull()).groupBy("request_id").agg(
        F.array_join(F.array_sort(F.collect_set("product_type")), ", ").alias("product_types")
    )
    total = lines.groupBy("request_id").agg(F.sum("price_usd").alias("total_usd"))
    out = requests.select("request_id").join(per_req, on="request_id", how="left").join(types, on="request_id", how="left")
    out = out.join(total, on="request_id", how="left")
    n = F.coalesce("n_codes", F.lit(0))
    return out.select(
        "request_id", F.coalesce("codes", F.lit("")).alias("codes"), n.cast("int").alias("n_codes"),
        (n * 3).cast("int").alias("pieces"), F.coalesce("product_types", F.lit("")).alias("product_types"),
        F.coalesce("total_usd", F.lit(0)).cast("decimal(18,2)").alias("total_usd"),
    )


def _ru(d: Column) -> Column:
    months = F.array(*[F.lit(m) for m in MONTHS_RU])
    return F.format_string("«%d» %s %d г.", F.dayofmonth(d), months[F.month(d) - 1], F.year(d))


def _en(d: Column) -> Column:
    months = F.array(*[F.lit(m) for m in MONTHS_EN])
    return F.format_string("%s %d, %d", months[F.month(d) - 1], F.dayofmonth(d), F.year(d))


def _iso(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def period_labels(requests: DataFrame) -> DataFrame:
    r = requests.select("request_id", _iso(F.col("start_date")).alias("s"), _iso(F.col("end_date")).alias("e"))
    r = r.where(F.col("s").isNotNull() & F.col("e").isNotNull())
    return r.select(
        "request_id", _ru(F.col("s")).alias("start_ru"), _ru(F.col("e")).alias("end_ru"),
        _en(F.col("s")).alias("start_en"), _en(F.col("e")).alias("end_en"),
        F.format_string("%d.%d.%d", F.dayofmonth("e"), F.month("e"), F.year("e")).alias("end_short"),
    )


def unprocessed(requests: DataFrame) -> DataFrame:
    return requests.where(~F.coalesce(F.col("processed"), F.lit(False))).select("request_id", "po_no", "created_at")


def workbook_extents(workbooks: DataFrame) -> DataFrame:
    """Used area per workbook file: rows and columns up to the last non-empty cell."""
    rows = workbooks.dropDuplicates(["kind", "request_id", "row_idx"]).select(
        "request_id", "kind", "file_name", "row_idx",
        F.array_max(F.transform(
            F.filter(F.transform("cells", lambda c, i: F.when(c.isNotNull() & (c != ""), i)), lambda x: x.isNotNull()),
            lambda x: x,
        )).alias("last_col"),
    )
    used = F.col("last_col").isNotNull()
    per_file = rows.groupBy("request_id", "kind", "file_name").agg(
        F.max(F.when(used, F.col("row_idx"))).alias("last_row"),
        F.max("last_col").alias("last_col"),
        F.count(F.when(used, F.col("row_idx"))).alias("used_rows"),
    )
    n_rows = F.coalesce(F.col("last_row") + 1, F.lit(0))
    return per_file.select(
        "request_id", "kind", "file_name", n_rows.cast("int").alias("n_rows"),
        F.coalesce(F.col("last_col") + 1, F.lit(0)).cast("int").alias("n_cols"),
        (n_rows - F.col("used_rows")).cast("int").alias("n_blank_rows"),
    )
