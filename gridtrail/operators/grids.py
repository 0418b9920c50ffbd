"""Fresh sheet exports (one row per sheet row) into the snapshot history.

A tab of one fetch is the unit: (fetched_at, manuf, sheet).  Locating the
header, naming columns and finding the used area are aggregates per tab
over its rows; the results are one small row per tab and are joined back
to the grid rows on the tab key.  Header naming walks the header cells
left to right inside one row (``aggregate`` over the cell array), since
a sub-header inherits the last component named to its left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import expand_codes
from ..session import ensure_checkpoint_dir

TAB_KEY = ["fetched_at", "manuf", "sheet"]
ANCHOR = "PO No."
ORDERS_ANCHOR = "RES PO"
ORDERS_LAYOUT = "orders"
# Component names that head a group of sub-header columns.
COMPONENTS = ["BODY", "BONNET", "DISC", "CAGE", "END CONNECTOR", "WNF", "SEAT", "WEDGE", "COVER", "FLANGE"]
WHITE = "(255, 255, 255)"
MISSING = "NULL"


def _layouts(manufacturers: DataFrame) -> DataFrame:
    return manufacturers.select(F.col("name").alias("manuf"), "layout")


def select_project_sheets(grids: DataFrame, manufacturers: DataFrame) -> DataFrame:
    tabs = grids.select(*TAB_KEY, "hidden").distinct().join(F.broadcast(_layouts(manufacturers)), on="manuf", how="left")
    orders = F.col("layout") == ORDERS_LAYOUT
    keep = ~F.col("hidden") & (
        (~F.coalesce(orders, F.lit(False)) & F.col("sheet").rlike(r"^P[0-9]"))
        | (F.coalesce(orders, F.lit(False)) & F.col("sheet").contains("orders"))
    )
    return tabs.where(keep).select(*TAB_KEY, "layout")


def _kept_rows(grids: DataFrame, tabs: DataFrame) -> DataFrame:
    return grids.join(tabs, on=TAB_KEY, how="inner")


def locate_header(grids: DataFrame, manufacturers: DataFrame) -> DataFrame:
    tabs = select_project_sheets(grids, manufacturers)
    rows = _kept_rows(grids, tabs)
    anchors = F.when(F.col("layout") == ORDERS_LAYOUT, F.array(F.lit(ANCHOR), F.lit(ORDERS_ANCHOR))).otherwise(
        F.array(F.lit(ANCHOR))
    )
    is_anchor = F.exists("cells", lambda c: F.array_contains(anchors, c["value"]))
    headers = rows.groupBy(*TAB_KEY).agg(F.max(F.when(is_anchor, F.col("row_idx"))).alias("header_row"))
    first = F.try_element_at("cells", F.lit(1))["value"]
    starts = (
        rows.join(headers.where(F.col("header_row").isNotNull()), on=TAB_KEY)
        .where((F.col("row_idx") > F.col("header_row")) & F.coalesce(first != "", F.lit(False)))
        .groupBy(*TAB_KEY)
        .agg(F.min("row_idx").alias("data_start"))
    )
    out = tabs.select(*TAB_KEY).join(headers, on=TAB_KEY, how="left").join(starts, on=TAB_KEY, how="left")
    depth = F.col("data_start") - F.col("header_row")
    status = (
        F.when(F.col("header_row").isNull(), "no_header")
        .when(F.col("data_start").isNull(), "no_data")
        .when(~depth.isin(1, 2), "bad_depth")
        .otherwise("ok")
    )
    return out.select(
        *TAB_KEY,
        F.col("header_row").cast("int").alias("header_row"),
        F.col("data_start").cast("int").alias("data_start"),
        depth.cast("int").alias("depth"),
        status.alias("status"),
    )


def _written(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def tab_layout(grids: DataFrame, manufacturers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Header location per tab and the kept column names, each computed once.

    Both are small (one row per tab, one per kept column) and every later
    pass over the cells needs them; they are checkpointed so that those
    passes read them instead of deriving them from the grid again.
    """
    loc = _written(locate_header(grids, manufacturers))
    names = _written(header_names(grids, manufacturers, loc))
    return loc, names


def normalise_name(text: Column) -> Column:
    t = F.regexp_replace(text, "\n", " ")
    t = F.regexp_replace(t, r"[^A-Za-z0-9 _]", "")
    t = F.trim(F.regexp_replace(t, " +", " "))
    return F.lower(F.regexp_replace(t, " ", "_"))


def _texts(cells: Column) -> Column:
    return F.transform(cells, lambda c: F.coalesce(c["value"], F.lit("")))


def header_names(grids: DataFrame, manufacturers: DataFrame, located: DataFrame | None = None) -> DataFrame:
    loc = _written(locate_header(grids, manufacturers)) if located is None else located
    ok = loc.where(F.col("status") == "ok").select(*TAB_KEY, "header_row", "depth")
    g = grids.select(*TAB_KEY, "row_idx", "cells").dropDuplicates([*TAB_KEY, "row_idx"])
    top = g.join(ok, on=TAB_KEY).where(F.col("row_idx") == F.col("header_row")).select(
        *TAB_KEY, "header_row", "depth", _texts(F.col("cells")).alias("t")
    )
    below = g.select(*TAB_KEY, (F.col("row_idx") - 1).alias("header_row"), _texts(F.col("cells")).alias("u"))
    h = top.join(below, on=[*TAB_KEY, "header_row"], how="left").withColumn(
        "u", F.coalesce("u", F.array().cast("array<string>"))
    )
    width = F.greatest(F.size("t"), F.size("u"))
    idx = F.sequence(F.lit(0), width - 1)
    cols = F.filter(idx, lambda i: i < width)

    def cell(arr, i):
        return F.coalesce(F.try_element_at(arr, i + 1), F.lit(""))

    comps = F.array(*[F.lit(c) for c in COMPONENTS])

    def step(acc, i):
        t, u = cell(F.col("t"), i), cell(F.col("u"), i)
        is_comp = F.array_contains(comps, t)
        current = F.when(is_comp, t).otherwise(acc["current"])
        name = (
            F.when(is_comp, F.concat(t, F.lit(" "), u))
            .when(t != "", t)
            .when(u != "", F.when(acc["current"].isNull(), u).otherwise(F.concat(acc["current"], F.lit(" "), u)))
        )
        entry = F.struct(i.alias("col_idx"), name.alias("raw"))
        return F.struct(current.alias("current"), F.concat(acc["names"], F.array(entry)).alias("names"))

    start = F.struct(
        F.lit(None).cast("string").alias("current"),
        F.array().cast("array<struct<col_idx:int,raw:string>>").alias("names"),
    )
    two_rows = F.aggregate(cols, start, step)["names"]
    one_row = F.transform(cols, lambda i: F.struct(i.alias("col_idx"), F.when(cell(F.col("t"), i) != "", cell(F.col("t"), i)).alias("raw")))
    named = h.select(*TAB_KEY, F.explode(F.when(F.col("depth") == 2, two_rows).otherwise(one_row)).alias("c"))
    named = named.where(F.col("c.raw").isNotNull()).select(
        *TAB_KEY, F.col("c.col_idx").cast("int").alias("col_idx"), normalise_name(F.col("c.raw")).alias("name")
    )
    clashes = named.groupBy(*TAB_KEY, "name").agg(F.count(F.lit(1)).alias("n")).groupBy(*TAB_KEY).agg(
        (F.max("n") <= 1).alias("ok")
    )
    return named.join(clashes, on=TAB_KEY)


def color_text(fmt: Column) -> Column:
    bg = fmt["background"]

    def ch(c):
        return F.coalesce(bg[c], F.lit(0.0)) * 255

    rgb = F.format_string("(%d, %d, %d)", ch("red").cast("int"), ch("green").cast("int"), ch("blue").cast("int"))
    return F.when(fmt.isNull() | bg.isNull(), F.lit(WHITE)).otherwise(rgb)


def decode_cells(grids: DataFrame, manufacturers: DataFrame, located=None, names=None) -> DataFrame:
    """Data cells of readable tabs at kept columns: row_no, col_idx, value, color."""
    if located is None:
        loc, all_names = tab_layout(grids, manufacturers)
        names = all_names if names is None else names
    else:
        loc = located
        names = _written(header_names(grids, manufacturers, loc)) if names is None else names
    ok = loc.where(F.col("status") == "ok").select(*TAB_KEY, "data_start")
    g = grids.select(*TAB_KEY, "row_idx", "cells").dropDuplicates([*TAB_KEY, "row_idx"])
    rows = g.join(ok, on=TAB_KEY)
    has_value = F.exists("cells", lambda c: c["value"].isNotNull())
    last = rows.groupBy(*TAB_KEY).agg(F.max(F.when(has_value, F.col("row_idx"))).alias("last_row"))
    span = ok.join(last, on=TAB_KEY).where(F.col("last_row") >= F.col("data_start"))
    positions = span.select(*TAB_KEY, "data_start", F.explode(F.sequence("data_start", "last_row")).alias("row_idx"))
    grid = positions.join(rows.drop("data_start"), on=[*TAB_KEY, "row_idx"], how="left")
    # One small array of kept column positions per tab; each row picks its cells in place.
    col_sets = names.groupBy(*TAB_KEY).agg(F.array_sort(F.collect_set("col_idx")).alias("cols"))
    picked = grid.join(col_sets, on=TAB_KEY).select(
        *TAB_KEY,
        (F.col("row_idx") - F.col("data_start") + 1).cast("int").alias("row_no"),
        F.explode(
            F.transform("cols", lambda i: F.struct(i.alias("col_idx"), F.try_element_at(F.col("cells"), i + 1).alias("cell")))
        ).alias("p"),
    )
    cells = picked.select(*TAB_KEY, "row_no", F.col("p.col_idx").alias("col_idx"), F.col("p.cell").alias("cell"))
    present = F.col("cell").isNotNull() & (F.col("cell.value").isNotNull() | F.col("cell.format").isNotNull())
    return cells.select(
        *TAB_KEY,
        "row_no",
        "col_idx",
        F.when(present, F.coalesce(F.regexp_replace("cell.value", "'", ""), F.lit(""))).otherwise(F.lit(MISSING)).alias("value"),
        F.when(present, color_text(F.col("cell.format"))).otherwise(F.lit(MISSING)).alias("color"),
    )


def expanded_codes(decoded: DataFrame, names: DataFrame, manufacturers: DataFrame) -> DataFrame:
    kks = names.where(F.col("name") == "kks").select(*TAB_KEY, "col_idx")
    layouts = _layouts(manufacturers)
    c = decoded.join(kks, on=[*TAB_KEY, "col_idx"]).join(F.broadcast(layouts), on="manuf", how="left")
    c = c.where(F.col("layout").isNull() | (F.col("layout") != ORDERS_LAYOUT))
    return c.select(*TAB_KEY, "row_no", F.col("value").alias("raw"), expand_codes(F.col("value")).alias("expanded"))


def stored_cells(grids: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """Cells of every loadable tab, named and decoded, kks codes expanded."""
    loc, names = tab_layout(grids, manufacturers)
    good = names.where("ok")
    decoded = decode_cells(grids, manufacturers, loc, good)
    layouts = _layouts(manufacturers)
    cells = decoded.join(good.select(*TAB_KEY, "col_idx", F.col("name").alias("key")), on=[*TAB_KEY, "col_idx"])
    cells = cells.join(F.broadcast(layouts), on="manuf", how="left")
    expand = (F.col("key") == "kks") & (F.col("layout").isNull() | (F.col("layout") != ORDERS_LAYOUT))
    return cells.select(
        F.col("fetched_at").alias("created_at"),
        "manuf",
        F.col("sheet").alias("sheet_name"),
        "row_no",
        "key",
        F.when(expand, expand_codes(F.col("value"))).otherwise(F.col("value")).alias("value"),
        "color",
    )


def rejected_tabs(grids: DataFrame, manufacturers: DataFrame) -> DataFrame:
    loc, names = tab_layout(grids, manufacturers)
    clash = names.where(~F.col("ok")).select(*TAB_KEY).distinct().withColumn("reason", F.lit("name_clash"))
    bad = loc.where(F.col("status") != "ok").select(*TAB_KEY, F.col("status").alias("reason"))
    return bad.unionByName(clash)


def snapshot_documents(cells: DataFrame, column: str) -> DataFrame:
    """One stored snapshot per tab: a JSON array of row objects with ``_row_number``."""
    rows = cells.groupBy("created_at", "manuf", "sheet_name", "row_no").agg(
        F.map_from_entries(F.collect_list(F.struct("key", column))).alias("m")
    )
    # _row_number is written as a JSON number ahead of the text values.
    values = F.to_json("m")
    obj = F.concat(
        F.lit('{"_row_number":'),
        F.col("row_no").cast("string"),
        F.when(F.size("m") > 0, F.concat(F.lit(","), F.substring(values, 2, 1 << 30))).otherwise(F.lit("}")),
    )
    docs = rows.groupBy("created_at", "manuf", "sheet_name").agg(
        F.sort_array(F.collect_list(F.struct("row_no", obj.alias("j")))).alias("rows")
    )
    content = F.concat(F.lit("["), F.array_join(F.transform("rows", lambda r: r["j"]), ","), F.lit("]"))
    return docs.select("created_at", "manuf", "sheet_name", content.alias("content"))
