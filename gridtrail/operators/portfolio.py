"""Commercial dashboard counts over the project portfolio.

Every report is a grouped count of unfinished projects; the results are
one row per type, site or manufacturer, so ordering and totals run on the
aggregated rows only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FINISHED = "ЗАВЕРШЕН"

# Dashboard project types: position, label, code.
PROJECT_TYPES = [
    (1, "Инжиниринг", "И"),
    (2, "Сопровождение", "С"),
    (3, "Инжиниринг и сопровождение", "И/С"),
    (4, "Производство", "П"),
    (5, "Инжиниринг и производство", "И/П"),
]
TOTAL_LABEL = "Итого:"

# Site spellings merged into the dashboard's name for the site.
SITE_ALIASES = {"Kaldera NPP": "АЭС «Кальдера»"}

# Entries of a manufacturer list that are not contract manufacturers.
NOT_A_SUPPLIER = ["tbd", "tender", "in-house", "unknown"]


def unfinished(portfolio: DataFrame) -> DataFrame:
    return portfolio.where(F.col("status").isNull() | (F.col("status") != FINISHED))


def clean_type(t):
    t = F.regexp_replace(t, " ", "")
    t = F.when(t == "С/И", "И/С").otherwise(t)
    return F.translate(t, "C", "С")


def type_counts(portfolio: DataFrame) -> DataFrame:
    spark = portfolio.sparkSession
    types = spark.createDataFrame(PROJECT_TYPES, "position int, label string, code string")
    counts = (
        unfinished(portfolio)
        .select(clean_type(F.col("project_type")).alias("code"))
        .where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rows = types.join(counts, on="code", how="left").select(
        "position", "label", "code", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )
    total = rows.agg(F.sum("n").cast("long").alias("n")).select(
        F.lit(len(PROJECT_TYPES) + 1).alias("position"), F.lit(TOTAL_LABEL).alias("label"), F.lit("").alias("code"), "n"
    )
    return rows.unionByName(total)


def clean_site(s):
    s = F.regexp_replace(s, r"^\s+|\s+$", "")
    for raw, name in SITE_ALIASES.items():
        s = F.when(s == raw, name).otherwise(s)
    return s


def site_counts(portfolio: DataFrame) -> DataFrame:
    sites = (
        unfinished(portfolio)
        .select(clean_site(F.col("site")).alias("site"))
        .where(F.col("site").isNotNull())
        .groupBy("site")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("site", "n", F.lit(False).alias("is_total"))
    )
    total = sites.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n")).select(
        F.lit(TOTAL_LABEL).alias("site"), "n", F.lit(True).alias("is_total")
    )
    return sites.unionByName(total).orderBy(F.col("is_total"), F.col("n").desc(), F.col("site"))


def manufacturer_counts(portfolio: DataFrame, manufacturers: DataFrame) -> DataFrame:
    pieces = unfinished(portfolio).where(F.col("manufacturers").isNotNull()).select(
        F.explode(F.split(F.col("manufacturers"), ", ")).alias("manufacturer")
    )
    low = F.lower(F.col("manufacturer"))
    keep = reduce(lambda a, b: a & b, [~low.contains(w) for w in NOT_A_SUPPLIER])
    known = manufacturers.select(F.col("name").alias("manufacturer")).distinct()
    return (
        pieces.where(keep)
        .join(known, on="manufacturer", how="left_anti")
        .groupBy("manufacturer")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), "manufacturer")
    )


def workload_counts(project_counts: DataFrame, open_sheets: DataFrame) -> DataFrame:
    a = project_counts.select("manufacturer", "n", F.lit("projects").alias("source"))
    b = open_sheets.select(
        F.col("manuf").alias("manufacturer"), F.col("open_sheets").cast("long").alias("n"), F.lit("sheets").alias("source")
    )
    return a.unionByName(b).orderBy(F.col("n").desc(), "source", "manufacturer")


def positioned(report: DataFrame, name: str, label: str, order) -> DataFrame:
    """Rows of one small aggregated report with their 1-based place in report order."""
    w = Window.orderBy(*order)
    return report.select(
        F.lit(name).alias("report"),
        F.row_number().over(w).cast("int").alias("position"),
        F.col(label).alias("label"),
        F.col("n").cast("long").alias("n"),
    )
