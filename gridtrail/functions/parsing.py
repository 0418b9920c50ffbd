"""Column expressions shared by the jobs.

Everything here is a plain ``Column`` built from Spark's built-in functions,
so it stays inside whole-stage code generation and runs on the executors.
Regular expressions use ``\\z`` for "end of text": Java's ``$`` also matches
before a final newline, which would let ``'12\\n'`` pass as digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Background colours the suppliers use, as the snapshot store spells them.
WHITE = "(255, 255, 255)"
GREEN = "(147, 196, 125)"
GRAY = "(153, 153, 153)"
YELLOW = "(255, 255, 0)"
COLOR_NAMES = {WHITE: "white", GREEN: "green", GRAY: "gray", YELLOW: "yellow"}

_MONTHS = "janfebmaraprmayjunjulaugsepoctnovdec"

# The accepted date spellings: d.M.yyyy, yyyy-MM-dd, d/M/yyyy and d-MMM-yyyy.
_DOTTED = r"^(\d{1,2})\.(\d{1,2})\.(\d{4})\z"
_ISO = r"^(\d{4})-(\d{2})-(\d{2})\z"
_SLASHED = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
_NAMED = r"^(\d{1,2})-([A-Za-z]{3})-(\d{4})\z"


def _ymd(y: Column, m: Column, d: Column) -> Column:
    text = F.concat_ws("-", y, F.lpad(m.cast("string"), 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_date(value: Column) -> Column:
    """The date a schedule cell holds, or null.

    The value is trimmed of spaces and must be one of the four spellings with
    a four-digit year and a real calendar day (``31.02.2026`` is null).
    """
    v = F.trim(value)
    dotted = F.when(
        v.rlike(_DOTTED),
        _ymd(F.regexp_extract(v, _DOTTED, 3), F.regexp_extract(v, _DOTTED, 2), F.regexp_extract(v, _DOTTED, 1)),
    )
    iso = F.when(
        v.rlike(_ISO),
        _ymd(F.regexp_extract(v, _ISO, 1), F.regexp_extract(v, _ISO, 2), F.regexp_extract(v, _ISO, 3)),
    )
    slashed = F.when(
        v.rlike(_SLASHED),
        _ymd(F.regexp_extract(v, _SLASHED, 3), F.regexp_extract(v, _SLASHED, 2), F.regexp_extract(v, _SLASHED, 1)),
    )
    pos = F.instr(F.lit(_MONTHS), F.lower(F.regexp_extract(v, _NAMED, 2)))
    named = F.when(
        v.rlike(_NAMED) & (pos % 3 == 1),
        _ymd(F.regexp_extract(v, _NAMED, 3), ((pos + 2) / 3).cast("int"), F.regexp_extract(v, _NAMED, 1)),
    )
    return F.coalesce(dotted, iso, slashed, named)


def is_digits(value: Column) -> Column:
    """One or more ASCII digits and nothing else; null input is false."""
    return F.coalesce(value.rlike(r"^[0-9]+\z"), F.lit(False))


def try_int(value: Column) -> Column:
    """Optional sign and digits fitting 32 bits, else null (``'2.0'`` is null)."""
    return F.when(value.rlike(r"^[+-]?[0-9]+\z"), value.try_cast("int"))


def color_name(value: Column) -> Column:
    """white / green / gray / yellow for the four known colours, else null."""
    v = F.lower(F.trim(value))
    expr = None
    for code, name in COLOR_NAMES.items():
        expr = F.when(v == code, name) if expr is None else expr.when(v == code, name)
    return expr


def pair_status(start_color: Column, end_color: Column) -> Column:
    """Progress of a milestone pair from its two cell colours.

    Both green: finished; start green and end white or yellow: in process.
    """
    s = color_name(start_color)
    e = color_name(end_color)
    return F.when((s == "green") & (e == "green"), "finished").when(
        (s == "green") & e.isin("white", "yellow"), "in_process"
    )


def project_of_sheet(sheet_name: Column) -> Column:
    """'P' + the leading digits of a sheet named P<digits>..., else null."""
    digits = F.regexp_extract(sheet_name, r"^P([0-9]+)", 1)
    return F.when(digits != "", F.concat(F.lit("P"), digits))


def is_blank(value: Column) -> Column:
    """Null, empty or only spaces."""
    return value.isNull() | (F.trim(value) == "")


def floor_percent(part: Column, whole: Column) -> Column:
    """Percentage with halves rounded up: floor((200*part + whole) / (2*whole))."""
    return F.floor((F.lit(200) * part + whole) / (F.lit(2) * whole)).cast("int")
