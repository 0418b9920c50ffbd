"""The schedule functions as SQL functions, for analysts working in SQL.

``register(spark)`` creates temporary SQL functions in the session.  Their
bodies are SQL expressions, so they run as built-in expressions inside
whole-stage code generation, not as Python UDFs.  They follow the same
rules as the column functions in :mod:`gridtrail.functions.parsing`; the
tests check both on the same values.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_DOTTED = r"^(\d{1,2})\.(\d{1,2})\.(\d{4})\z"
_ISO = r"^(\d{4})-(\d{2})-(\d{2})\z"
_SLASHED = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
_NAMED = r"^(\d{1,2})-([A-Za-z]{3})-(\d{4})\z"


def _ymd(y: str, m: str, d: str) -> str:
    return f"try_to_date(concat_ws('-', {y}, lpad({m}, 2, '0'), lpad({d}, 2, '0')), 'yyyy-MM-dd')"


def _g(pattern: str, i: int) -> str:
    return f"regexp_extract(trim(v), r'{pattern}', {i})"


_MONTH_POS = f"instr('janfebmaraprmayjunjulaugsepoctnovdec', lower({_g(_NAMED, 2)}))"

# name -> (parameters, return type, body)
FUNCTIONS = {
    "color_name": (
        "c STRING", "STRING",
        "CASE lower(trim(c)) WHEN '(255, 255, 255)' THEN 'white' WHEN '(147, 196, 125)' THEN 'green' "
        "WHEN '(153, 153, 153)' THEN 'gray' WHEN '(255, 255, 0)' THEN 'yellow' END",
    ),
    "process_status": (
        "start_color STRING, end_color STRING", "STRING",
        "CASE WHEN color_name(start_color) = 'green' AND color_name(end_color) = 'green' THEN 'finished' "
        "WHEN color_name(start_color) = 'green' AND color_name(end_color) IN ('white', 'yellow') THEN 'in_process' END",
    ),
    "parse_schedule_date": (
        "v STRING", "DATE",
        "coalesce("
        f"CASE WHEN trim(v) RLIKE r'{_DOTTED}' THEN {_ymd(_g(_DOTTED, 3), _g(_DOTTED, 2), _g(_DOTTED, 1))} END, "
        f"CASE WHEN trim(v) RLIKE r'{_ISO}' THEN {_ymd(_g(_ISO, 1), _g(_ISO, 2), _g(_ISO, 3))} END, "
        f"CASE WHEN trim(v) RLIKE r'{_SLASHED}' THEN {_ymd(_g(_SLASHED, 3), _g(_SLASHED, 2), _g(_SLASHED, 1))} END, "
        f"CASE WHEN trim(v) RLIKE r'{_NAMED}' AND {_MONTH_POS} % 3 = 1 "
        f"THEN {_ymd(_g(_NAMED, 3), f'CAST(CAST(({_MONTH_POS} + 2) / 3 AS INT) AS STRING)', _g(_NAMED, 1))} END)",
    ),
    "try_parse_int": ("v STRING", "INT", r"CASE WHEN v RLIKE r'^[+-]?[0-9]+\z' THEN try_cast(v AS INT) END"),
    "is_digits": ("v STRING", "BOOLEAN", r"coalesce(v RLIKE r'^[0-9]+\z', false)"),
    "is_project_no": ("po_no STRING", "BOOLEAN", r"coalesce(substring_index(po_no, '-', 1) RLIKE r'^P[0-9]+\z', false)"),
    "is_po_item": ("v STRING", "BOOLEAN", r"coalesce(v RLIKE r'^[0-9]+\.[0-9]+\z', false)"),
    "is_priority": ("v STRING", "BOOLEAN", "coalesce(lower(v) IN ('urgent', 'high', 'normal'), false)"),
    "is_status": ("v STRING", "BOOLEAN", "coalesce(lower(v) IN ('live', 'pending', 'finished', 'hold'), false)"),
}


def register(spark: SparkSession) -> list[str]:
    """Create the catalog's temporary functions in ``spark``; returns their names."""
    for name, (params, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(FUNCTIONS)
