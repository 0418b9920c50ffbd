"""Commercial dashboard jobs and the leads export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import portfolio as pf
from ..operators import quality as q
from ..operators.ordering import number_rows
from ..sources.tables import read_table
from ..sources.versions import write_version


def portfolio_type_counts(spark: SparkSession, base: str) -> DataFrame:
    return pf.type_counts(read_table(spark, base, "portfolio"))


def portfolio_site_counts(spark: SparkSession, base: str) -> DataFrame:
    return pf.site_counts(read_table(spark, base, "portfolio"))


def portfolio_manufacturer_counts(spark: SparkSession, base: str) -> DataFrame:
    return pf.manufacturer_counts(read_table(spark, base, "portfolio"), read_table(spark, base, "manufacturers"))


def _workload(portfolio, manufacturers, values) -> DataFrame:
    return pf.workload_counts(pf.manufacturer_counts(portfolio, manufacturers), q.open_sheets_by_manufacturer(values))


def manufacturer_workload_counts(spark: SparkSession, base: str) -> DataFrame:
    return _workload(
        read_table(spark, base, "portfolio"),
        read_table(spark, base, "manufacturers"),
        read_table(spark, base, "schedule_values"),
    )


def dashboard_reports(portfolio: DataFrame, manufacturers: DataFrame, values: DataFrame) -> DataFrame:
    """The three dashboard reports as (report, position, label, n)."""
    types = pf.type_counts(portfolio).select(F.lit("types").alias("report"), "position", "label", "n")
    sites = pf.positioned(pf.site_counts(portfolio), "sites", "site", [F.col("is_total"), F.col("n").desc(), F.col("site")])
    work = pf.positioned(
        _workload(portfolio, manufacturers, values), "manufacturers", "manufacturer",
        [F.col("n").desc(), F.col("source"), F.col("manufacturer")],
    )
    return types.unionByName(sites).unionByName(work)


def commercial_dashboard_run(spark: SparkSession, base: str) -> DataFrame:
    return dashboard_reports(
        read_table(spark, base, "portfolio"),
        read_table(spark, base, "manufacturers"),
        read_table(spark, base, "schedule_values"),
    )


def publish_dashboard(spark: SparkSession, base: str, out_dir: str) -> str:
    """Publish today's dashboard tables as one new version.

    One write job computes all three reports from a single read of each
    input, one sub-folder per report.  Readers take the newest version
    (``read_latest``), so every report is replaced as a whole and no row
    of an earlier run shows through.
    """
    return write_version(commercial_dashboard_run(spark, base), out_dir, partition_by=["report"])


# Lead fields built from the order tables: each export column and its source.
LEAD_OWNER = "AUTOMOBILE"


def _text(c):
    return F.coalesce(c.cast("string"), F.lit(""))


def _money(c):
    return F.coalesce(c.cast("decimal(38,2)").cast("string"), F.lit(""))


def leads(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    j = orders.join(customer, orders.o_custkey == customer.c_custkey).join(
        nation, customer.c_nationkey == nation.n_nationkey
    )
    return j.select(
        _text(F.col("o_orderkey")).alias("lead_no"),
        F.col("c_mktsegment").alias("owner"),
        _text(F.col("o_orderstatus")).alias("stage"),
        _text(F.col("n_name")).alias("site"),
        F.coalesce(F.date_format("o_orderdate", "yyyy-MM-dd"), F.lit("")).alias("units"),
        _text(F.col("o_orderpriority")).alias("type"),
        _text(F.col("c_custkey")).alias("lot"),
        _text(F.col("c_name")).alias("equipment"),
        _text(F.col("n_regionkey")).alias("safety_class"),
        _text(F.col("c_nationkey")).alias("qty"),
        _money(F.col("c_acctbal")).alias("max_price"),
        F.lit("USD").alias("currency"),
        _money(F.col("o_totalprice")).alias("offer_price"),
    )


def leads_export(spark: SparkSession, base: str, owner: str = LEAD_OWNER) -> DataFrame:
    """One owner's leads, numbered in text order of the lead number."""
    rows = leads(read_table(spark, base, "orders"), read_table(spark, base, "customer"), read_table(spark, base, "nation"))
    mine = rows.where(F.col("owner") == owner).drop("owner")
    out = number_rows(mine, [F.col("lead_no")])
    return out.select("position", *[c for c in mine.columns])


def write_leads_export(spark: SparkSession, base: str, out_dir: str, owner: str = LEAD_OWNER) -> str:
    """Publish the export as a new version of CSV files with the header row; the body is today's leads."""
    return write_version(leads_export(spark, base, owner).orderBy("position"), out_dir, fmt="csv", header=True)


# The leads export stated in SQL over the same tables, used to test the job.
LEADS_EXPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY CAST(o.o_orderkey AS VARCHAR)) AS INTEGER) AS position,
       CAST(o.o_orderkey AS VARCHAR) AS lead_no,
       coalesce(o.o_orderstatus, '') AS stage,
       coalesce(n.n_name, '') AS site,
       coalesce(strftime(o.o_orderdate, '%Y-%m-%d'), '') AS units,
       coalesce(o.o_orderpriority, '') AS type,
       CAST(c.c_custkey AS VARCHAR) AS lot,
       coalesce(c.c_name, '') AS equipment,
       coalesce(CAST(n.n_regionkey AS VARCHAR), '') AS safety_class,
       coalesce(CAST(c.c_nationkey AS VARCHAR), '') AS qty,
       coalesce(printf('%.2f', c.c_acctbal), '') AS max_price,
       'USD' AS currency,
       coalesce(printf('%.2f', o.o_totalprice), '') AS offer_price
FROM orders o
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
WHERE c.c_mktsegment = 'AUTOMOBILE'
"""


# The project-type counts stated in SQL over portfolio.
PORTFOLIO_TYPE_COUNTS_SQL = """
WITH cleaned AS (
  SELECT replace(CASE WHEN replace(project_type, ' ', '') = 'С/И' THEN 'И/С' ELSE replace(project_type, ' ', '') END,
                 'C', 'С') AS code
  FROM portfolio
  WHERE (status IS NULL OR status <> 'ЗАВЕРШЕН') AND project_type IS NOT NULL
),
types(position, label, code) AS (
  VALUES (1, 'Инжиниринг', 'И'), (2, 'Сопровождение', 'С'), (3, 'Инжиниринг и сопровождение', 'И/С'),
         (4, 'Производство', 'П'), (5, 'Инжиниринг и производство', 'И/П')
),
counted AS (
  SELECT t.position, t.label, t.code, (SELECT count(*) FROM cleaned c WHERE c.code = t.code) AS n FROM types t
)
SELECT CAST(position AS INTEGER) AS position, label, code, n FROM counted
UNION ALL
SELECT 6, 'Итого:', '', sum(n) FROM counted
"""
