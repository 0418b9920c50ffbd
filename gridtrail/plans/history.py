"""Jobs over the stored snapshot history (values and colours)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import is_blank, parse_date
from ..operators import cells as cell_ops
from ..operators import changes as change_ops
from ..operators import quality as quality_ops
from ..operators import snapshots as snap_ops
from ..sources.snapshots import SNAPSHOT_KEY
from ..sources.tables import read_table
from ..sources.versions import write_version

# Reporting instant of the history and the two-week baseline cutoff.
REPORT_AS_OF = "2026-02-13 15:00:00"
BASELINE_CUTOFF = "2026-01-30 15:00:00"


def _values(spark, base):
    return read_table(spark, base, "schedule_values")


def _colors(spark, base):
    return read_table(spark, base, "schedule_colors")


def _as_timestamp(df: DataFrame, *cols: str) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("timestamp") for c in cols})


def latest_snapshots(spark: SparkSession, base: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return _as_timestamp(snap_ops.latest_snapshots(_values(spark, base), as_of), "created_at")


def snapshot_as_of(spark: SparkSession, base: str, cutoff: str = BASELINE_CUTOFF) -> DataFrame:
    return _as_timestamp(snap_ops.snapshot_as_of(_values(spark, base), cutoff), "created_at")


def snapshot_index(spark: SparkSession, base: str) -> DataFrame:
    idx = snap_ops.snapshot_index(_values(spark, base)).drop("fp")
    return _as_timestamp(idx, "created_at")


def read_snapshot_rows(spark: SparkSession, base: str) -> DataFrame:
    return _as_timestamp(cell_ops.cell_values(_values(spark, base)), "created_at")


def schedule_cells(spark: SparkSession, base: str) -> DataFrame:
    return _as_timestamp(cell_ops.schedule_cells(_values(spark, base), _colors(spark, base)), "created_at")


def align_values_colors(spark: SparkSession, base: str) -> DataFrame:
    return _as_timestamp(cell_ops.align_values_colors(_values(spark, base), _colors(spark, base)), "created_at")


def _stages(spark, base):
    return read_table(spark, base, "project_stages")


def _manufacturers(spark, base):
    return read_table(spark, base, "manufacturers")


def cell_change_log(spark: SparkSession, base: str) -> DataFrame:
    return _as_timestamp(change_ops.cell_change_log(_values(spark, base)), "created_at", "prev_created_at")


def item_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Cell changes by order item, which inserted and moved rows don't disturb."""
    return _as_timestamp(change_ops.cell_change_log(_values(spark, base), by_item=True), "created_at", "prev_created_at")


def date_slips(spark: SparkSession, base: str) -> DataFrame:
    return _as_timestamp(change_ops.date_slips(change_ops.cell_change_log(_values(spark, base))), "created_at")


def shift_register_export(spark: SparkSession, base: str) -> DataFrame:
    changes = change_ops.cell_change_log(_values(spark, base))
    return _as_timestamp(change_ops.shift_register(changes, _stages(spark, base)), "created_at")


def sheet_last_change_by_manufacturer(spark: SparkSession, base: str) -> DataFrame:
    return _as_timestamp(change_ops.sheet_last_change(_values(spark, base)), "last_changed_at")


def changed_sheets(spark: SparkSession, base: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    out = change_ops.changed_sheets(_values(spark, base), _colors(spark, base), as_of).drop("any_live")
    return _as_timestamp(out, "current_at", "baseline_at")


def stale_sheets(
    spark: SparkSession, base: str, as_of: str = REPORT_AS_OF, values: DataFrame | None = None, colors: DataFrame | None = None
) -> DataFrame:
    """``values`` and ``colors`` are read from ``base`` unless a caller holds the snapshots that count."""
    values = _values(spark, base) if values is None else values
    colors = _colors(spark, base) if colors is None else colors
    return change_ops.stale_sheets(values, colors, _manufacturers(spark, base), as_of)


def parse_milestone_dates(spark: SparkSession, base: str) -> DataFrame:
    rows = quality_ops.latest_rows(_values(spark, base))
    names = _stages(spark, base).select(F.col("stage_name").alias("key")).distinct()
    cells = rows.select(*SNAPSHOT_KEY, "row_no", F.explode("vals").alias("key", "value")).join(
        names, on="key", how="left_semi"
    )
    date = parse_date(F.col("value"))
    kind = (
        F.when(is_blank(F.col("value")), "blank")
        .when(F.col("value") == "NA", "na")
        .when(date.isNotNull(), "date")
        .otherwise("invalid")
    )
    out = cells.select(
        "manuf", "sheet_name", "created_at", "row_no", "key", "value", kind.alias("kind"),
        F.when(kind == "date", date).alias("date"),
    )
    return _as_timestamp(out, "created_at")


# Latest schedule cells typed and classified with the SQL function catalog.
CATALOG_SQL = """
SELECT manuf, sheet_name, row_no, key, value, color,
       color_name(color) AS color_name,
       parse_schedule_date(value) AS date_value,
       try_parse_int(value) AS int_value,
       CASE key
         WHEN 'po_no' THEN is_project_no(value)
         WHEN 'lot' THEN is_digits(value)
         WHEN 'size' THEN is_digits(value)
         WHEN 'po_item' THEN is_po_item(value)
         WHEN 'priority' THEN is_priority(value)
         WHEN 'status' THEN is_status(value)
       END AS passes_rule
FROM latest_schedule_cells
"""


def sql_function_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The latest snapshots' cells run through the SQL function catalog."""
    from ..functions.catalog import register

    register(spark)
    values, colors = _values(spark, base), _colors(spark, base)
    keys = snap_ops.latest_snapshot_keys(values)
    cells = cell_ops.schedule_cells(snap_ops.restrict_to(values, keys), snap_ops.restrict_to(colors, keys), exclude=())
    cells.createOrReplaceTempView("latest_schedule_cells")
    return spark.sql(CATALOG_SQL)


# Newest snapshot per sheet, stated in SQL over schedule_values, used to test the job.
LATEST_SNAPSHOTS_SQL = """
WITH latest AS (
  SELECT manuf, sheet_name, max(created_at) AS created_at FROM schedule_values GROUP BY manuf, sheet_name
)
SELECT l.manuf, l.sheet_name, CAST(l.created_at AS TIMESTAMP) AS created_at,
       (SELECT CAST(max(json_array_length(v.content)) AS INTEGER) FROM schedule_values v
         WHERE v.manuf = l.manuf AND v.sheet_name = l.sheet_name AND v.created_at = l.created_at) AS n_rows,
       l.created_at > TIMESTAMP '2026-02-12 15:00:00' AS fresh
FROM latest l
"""

# Newest snapshot per sheet before the two-week cutoff, stated in SQL.
SNAPSHOT_AS_OF_SQL = """
WITH base AS (
  SELECT manuf, sheet_name, max(created_at) AS created_at FROM schedule_values
  WHERE created_at < TIMESTAMP '2026-01-30 15:00:00' GROUP BY manuf, sheet_name
)
SELECT b.manuf, b.sheet_name, CAST(b.created_at AS TIMESTAMP) AS created_at,
       (SELECT CAST(max(json_array_length(v.content)) AS INTEGER) FROM schedule_values v
         WHERE v.manuf = b.manuf AND v.sheet_name = b.sheet_name AND v.created_at = b.created_at) AS n_rows
FROM base b
"""


def publish_sheet_last_change(spark: SparkSession, base: str, out_dir: str) -> str:
    """Publish one report per manufacturer present as a new version.

    Readers use ``read_latest_per(spark, out_dir, "manuf")``: each
    manufacturer's newest report wins, and manufacturers absent from this
    run keep their earlier report untouched.
    """
    return write_version(sheet_last_change_by_manufacturer(spark, base), out_dir, partition_by=["manuf"])


def publish_shift_register(spark: SparkSession, base: str, out_dir: str) -> str:
    """Publish the whole register as the newest version; an empty result publishes an empty register."""
    return write_version(shift_register_export(spark, base), out_dir)
