"""Column expressions over document text.  White space is the space and U+0009 to U+000D."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column | str) -> Column:
    """The runs of characters between white space; an empty array for null."""
    return F.array_remove(F.split(text_or_empty(text), SPACES), "")


def without_spaces(text: Column | str) -> Column:
    return F.regexp_replace(text_or_empty(text), SPACES, "")


def count_symbols(text: Column | str) -> Column:
    return F.length(F.regexp_replace(text_or_empty(text), f"[^{SYMBOLS}]+", ""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` reads it.

    A plain column reference inside a lambda may be replaced by its expression
    and computed again for every array element.
    """
    return F.transform(F.array(value), body)[0]
