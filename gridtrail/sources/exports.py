"""Reading exported JSON files: records with optional fields and workbooks with ragged rows.

Each line of a file is one JSON document.  Lines are read as text and parsed against a schema, so a
document that is cut off or doesn't fit the schema keeps its text and the file it came from, and the
others load.  What a document leaves out is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROKEN = "_broken"
WORKBOOK = (
    "sheets array<struct<properties: struct<title: string, hidden: boolean>, data: array<struct<rowData: array<struct<"
    "values: array<struct<formattedValue: string, userEnteredFormat: struct<backgroundColor: "
    "struct<red: double, green: double, blue: double>>>>>>>>>>"
)


def read_documents(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, DataFrame]:
    """The documents under ``path`` as ``doc`` (of ``schema``), and the broken ones as ``origin, text``.

    ``doc`` is null for a broken document.  A filter on it would parse every document again, so readers
    that unnest ``doc`` anyway, which skips nulls, leave it out.
    Columns that the folder names hold, such as ``manuf=...``, come along.  Blank lines are no documents.
    """
    lines = spark.read.text(path)
    parsed = F.from_json("value", f"{schema}, {BROKEN} string", {"columnNameOfCorruptRecord": BROKEN})
    lines = lines.where(F.trim("value") != "").select("*", parsed.alias("doc"), F.col("_metadata.file_path").alias("origin"))
    bad = F.col("doc").isNull() | F.col(f"doc.{BROKEN}").isNotNull()
    folders = [c for c in lines.columns if c not in ("value", "doc", "origin")]
    return (
        lines.select(*folders, F.when(~bad, F.col("doc").dropFields(BROKEN)).alias("doc")),
        lines.where(bad).select(*folders, "origin", F.col("value").alias("text")),
    )


def read_records(spark: SparkSession, path: str, fields: str) -> tuple[DataFrame, DataFrame]:
    """Exported ``{id, fields}`` records as a table with ``id`` and the typed ``fields``, and the broken lines."""
    docs, broken = read_documents(spark, path, f"id string, fields struct<{fields}>")
    return docs.where("doc IS NOT NULL").select("doc.id", "doc.fields.*"), broken


def read_workbooks(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The cells of exported workbooks, and the broken documents.

    One row per exported cell, empty ones included, with ``sheet, hidden, row_idx, col_idx`` (from 0), ``value``,
    ``has_format`` and the background's ``red, green, blue``.  Short rows aren't padded.
    """
    docs, broken = read_documents(spark, path, WORKBOOK)
    folders = [c for c in docs.columns if c != "doc"]
    sheets = docs.select(*folders, F.explode("doc.sheets").alias("s"))
    rows = sheets.select(
        *folders, F.col("s.properties.title").alias("sheet"), F.col("s.properties.hidden").alias("hidden"),
        F.posexplode(F.flatten("s.data.rowData")).alias("row_idx", "row"),
    )
    cells = rows.select(*folders, "sheet", "hidden", "row_idx", F.posexplode("row.values").alias("col_idx", "cell"))
    background = F.col("cell.userEnteredFormat.backgroundColor")
    return cells.select(
        *folders, "sheet", "hidden", "row_idx", "col_idx", F.col("cell.formattedValue").alias("value"),
        F.col("cell.userEnteredFormat").isNotNull().alias("has_format"),
        *[background[channel].alias(channel) for channel in ("red", "green", "blue")],
    ), broken
