"""The SQL function catalog agrees with the column functions."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridtrail.functions import parsing as p
from gridtrail.functions.catalog import register
from gridtrail.operators.quality import row_rule_checks

VALUES = ["01.02.2026", " 5.3.2026 ", "2026-02-03", "7/8/2026", "09-Feb-2026", "09-Fex-2026", "31.02.2026",
          "01.02.26", "soon", "TBD", "", None, "12.01.2026\n", "2", "+3", "2.0", "99999999999", "P12-VM-1", "Р12-VM",
          "1.2", "1,2", "Live", " live", "URGENT", "(255, 255, 255)", "(147, 196, 125)", " (255, 255, 0) ", "NULL"]


def test_sql_functions_match_column_functions(spark):
    register(spark)
    df = spark.createDataFrame([(v, w) for v in VALUES for w in VALUES[-4:]], "v string, w string")
    df.createOrReplaceTempView("catalog_values")
    sql = spark.sql(
        "SELECT v, w, parse_schedule_date(v) AS d, try_parse_int(v) AS i, color_name(v) AS c, process_status(v, w) AS s, "
        "is_digits(v) AS dg, is_project_no(v) AS pn, is_po_item(v) AS pi, is_priority(v) AS pr, is_status(v) AS st "
        "FROM catalog_values"
    )
    rules = dict(row_rule_checks(F.create_map(
        *[x for k in ("po_no", "lot", "po_item", "priority", "status") for x in (F.lit(k), F.col("v"))])))
    cols = df.select(
        "v", "w", p.parse_date(F.col("v")).alias("d"), p.try_int(F.col("v")).alias("i"), p.color_name(F.col("v")).alias("c"),
        p.pair_status(F.col("v"), F.col("w")).alias("s"), p.is_digits(F.col("v")).alias("dg"), rules["project_no"].alias("pn"),
        rules["po_item"].alias("pi"), rules["priority"].alias("pr"), rules["status"].alias("st"),
    )
    assert sorted(map(tuple, sql.collect()), key=lambda t: (str(t[0]), str(t[1]))) == sorted(
        map(tuple, cols.collect()), key=lambda t: (str(t[0]), str(t[1])))
