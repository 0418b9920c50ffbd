"""Loads of exported JSON files into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.exports import read_records, read_workbooks

LISTS = ["manufacturer", "po_no", "type_en", "type_ru", "lots", "items"]
DOCUMENT_FIELDS = ", ".join([
    "status: string", "stage: string", "saved: boolean", "rev: int", "last_uploaded: timestamp", "last_modified: timestamp",
    *[f"{name}: array<string>" for name in LISTS], "all_items: string",
    "revisions: array<struct<date: string, files: array<struct<url: string, filename: string, size: bigint>>>>",
])


def load_document_records(spark: SparkSession, exported: str, broken_out: str) -> DataFrame:
    """Exported document records as a typed table with the number of revisions and files.

    Lines that can't be read are appended to ``broken_out`` with their text and file.
    """
    records, broken = read_records(spark, exported, DOCUMENT_FIELDS)
    broken.write.mode("append").parquet(broken_out)
    files = F.aggregate("revisions", F.lit(0), lambda n, r: n + F.coalesce(F.size(r["files"]), F.lit(0)))
    return records.withColumns({
        "n_revisions": F.coalesce(F.when(F.col("revisions").isNotNull(), F.size("revisions")), F.lit(0)),
        "n_files": F.coalesce(files, F.lit(0)),
    }).drop("revisions")


def load_workbook_cells(spark: SparkSession, exported: str, broken_out: str) -> DataFrame:
    """The cells of exported workbooks, filed by ``fetched_at`` and ``manuf``, as one table.

    Documents that can't be read are appended to ``broken_out`` with their text and file.
    """
    cells, broken = read_workbooks(spark, exported)
    broken.write.mode("append").parquet(broken_out)
    return cells.select(
        F.col("fetched_at").cast("timestamp").alias("fetched_at"), F.col("manuf").cast("string").alias("manuf"),
        *[c for c in cells.columns if c not in ("fetched_at", "manuf")],
    )
