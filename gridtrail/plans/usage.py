"""Material-usage report jobs over ``usage_requests`` and ``order_workbooks``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import usage as u
from ..session import checkpointed
from ..sources.files import exists
from ..sources.tables import read_table


def _req(spark, base):
    return read_table(spark, base, "usage_requests")


def _wb(spark, base):
    return read_table(spark, base, "order_workbooks")


def workbook_extents(spark: SparkSession, base: str) -> DataFrame:
    return u.workbook_extents(_wb(spark, base))


def po_code_table(spark: SparkSession, base: str) -> DataFrame:
    return u.po_code_table(_wb(spark, base))


def cs_parts_table(spark: SparkSession, base: str) -> DataFrame:
    return u.cs_parts_table(_wb(spark, base))


def _tables(spark, base):
    wb = _wb(spark, base)
    return _req(spark, base), u.po_code_table(wb), u.cs_parts_table(wb)


def request_code_matches(spark: SparkSession, base: str) -> DataFrame:
    req, po, cs = _tables(spark, base)
    return u.code_matches(req, u.code_hits(req, po, cs))


def _lines_and_totals(req: DataFrame, po: DataFrame, cs: DataFrame) -> tuple[DataFrame, DataFrame]:
    hits = u.code_hits(req, po, cs)
    matches = u.code_matches(req, hits)
    lines = u.usage_lines(matches, hits, po, cs)
    return lines, u.usage_totals(req, matches, lines, hits, po)


def material_usage_lines(spark: SparkSession, base: str) -> DataFrame:
    return _lines_and_totals(*_tables(spark, base))[0]


def material_usage_totals(spark: SparkSession, base: str) -> DataFrame:
    return _lines_and_totals(*_tables(spark, base))[1]


def request_period_labels(spark: SparkSession, base: str) -> DataFrame:
    return u.period_labels(_req(spark, base))


def unprocessed_requests(spark: SparkSession, base: str) -> DataFrame:
    return u.unprocessed(_req(spark, base))


def _run_rows(req: DataFrame, wb: DataFrame):
    todo = u.unprocessed(req).select("request_id")
    mine = req.join(todo, on="request_id", how="left_semi")
    wb = wb.join(todo, on="request_id", how="left_semi")
    lines, totals = _lines_and_totals(mine, u.po_code_table(wb), u.cs_parts_table(wb))
    counts = lines.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_lines"))
    result = totals.join(counts, on="request_id", how="left").select(
        "request_id", "codes", "pieces", "product_types", "total_usd",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
    )
    return result, lines, totals, u.period_labels(mine)


def material_usage_run(spark: SparkSession, base: str) -> DataFrame:
    """Unprocessed requests with the figures their reports carry."""
    return _run_rows(_req(spark, base), _wb(spark, base))[0]


def produce_usage_reports(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write one report per unprocessed request, then flag those requests processed.

    Reports go to ``out_dir/reports/{lines,totals,periods}`` partitioned by
    request, so each request's report is its own folder.  The processed
    flags are appended to ``out_dir/processed`` only after the reports are
    written, and requests flagged there are skipped by the next run.  The
    flag names the run whose lines count, so lines of a run that stopped
    before its flags are passed over by ``read_usage_report``.  A
    request with bad cells yields null figures, never an exception, so it
    does not stop the others.
    """
    req = _req(spark, base)
    flags = os.path.join(out_dir, "processed")
    if exists(spark, flags):
        req = req.join(spark.read.parquet(flags).select("request_id"), on="request_id", how="left_anti")
    result, lines, totals, periods = _run_rows(req, _wb(spark, base))
    result = checkpointed(result)
    run = uuid.uuid4().hex
    for name, df in (("lines", lines), ("totals", totals), ("periods", periods)):
        df.withColumn("run", F.lit(run)).write.mode("append").partitionBy("request_id").parquet(os.path.join(out_dir, "reports", name))
    flagged = result.select("request_id", F.lit(run).alias("run"), F.current_timestamp().alias("processed_at"))
    flagged.write.mode("append").parquet(flags)
    return result


def read_usage_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The rows of one report (``lines``, ``totals`` or ``periods``) that finished runs delivered."""
    finished = spark.read.parquet(os.path.join(out_dir, "processed")).select("request_id", "run").distinct()
    return spark.read.parquet(os.path.join(out_dir, "reports", name)).join(finished, on=["request_id", "run"], how="left_semi").drop("run")


# Requests still waiting for their report, stated in SQL.
UNPROCESSED_REQUESTS_SQL = """
SELECT request_id, po_no, created_at FROM usage_requests WHERE processed IS NULL OR NOT processed
"""


# The used area of each order workbook file, stated in SQL.
WORKBOOK_EXTENTS_SQL = """
WITH rows AS (SELECT DISTINCT ON (kind, request_id, row_idx) * FROM order_workbooks),
cells AS (
  SELECT request_id, kind, file_name, row_idx, u.pos - 1 AS col, u.v
  FROM rows, unnest(cells) WITH ORDINALITY AS u(v, pos)
  WHERE u.v IS NOT NULL AND u.v <> ''
),
files AS (SELECT DISTINCT request_id, kind, file_name FROM rows)
SELECT f.request_id, f.kind, f.file_name,
       CAST(coalesce(max(c.row_idx) + 1, 0) AS INTEGER) AS n_rows,
       CAST(coalesce(max(c.col) + 1, 0) AS INTEGER) AS n_cols,
       CAST(coalesce(max(c.row_idx) + 1, 0) - count(DISTINCT c.row_idx) AS INTEGER) AS n_blank_rows
FROM files f LEFT JOIN cells c USING (request_id, kind, file_name)
GROUP BY f.request_id, f.kind, f.file_name
"""
