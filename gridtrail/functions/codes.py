"""Equipment-code shorthand.

Suppliers write several plant codes at once with bracketed lists of
numbers.  A cell is split on white space into tokens and each token is
expanded by the first rule that matches at its start:

* ``10(20)KBF71AA201(202,203)`` - heads ``10, 20``, middle ``KBF71AA``,
  tails ``201, 202, 203``; anything after the second list is dropped.
* ``10(20,30)KBF71AA201`` - heads ``10, 20, 30``; the next ten characters
  are the middle plus a three-character tail.
* ``10KBF71AA201(202)`` - head = first two characters, the three
  characters before ``(`` plus the list are the tails.

Codes are head + middle + tail with heads as the outer loop.  Tokens that
match no rule are kept unchanged.  Everything is built from array
functions, so expansion runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIST = r"\d+(?:,\d+)*"
_TWO_LISTS = rf"^(\d+)\(({_LIST})\)([^(]*)([^(]{{3}})\(({_LIST})\)"
_HEAD_LIST = rf"^(\d+)\(({_LIST})\)(.+)$"
_TAIL_LIST = rf"^(.{{2}})([^(]*)([^(]{{3}})\(({_LIST})\)"


def _combine(heads: Column, middle: Column, tails: Column) -> Column:
    return F.flatten(F.transform(heads, lambda h: F.transform(tails, lambda t: F.concat(h, middle, t))))


def expand_token(tok: Column) -> Column:
    """The codes one token stands for, as an array."""

    def g(pattern: str, i: int) -> Column:
        return F.regexp_extract(tok, pattern, i)

    two = _combine(
        F.concat(F.array(g(_TWO_LISTS, 1)), F.split(g(_TWO_LISTS, 2), ",")),
        g(_TWO_LISTS, 3),
        F.concat(F.array(g(_TWO_LISTS, 4)), F.split(g(_TWO_LISTS, 5), ",")),
    )
    nxt = F.substring(g(_HEAD_LIST, 3), 1, 10)
    n = F.length(nxt)
    mid = F.substring(nxt, 1, F.greatest(n - 3, F.lit(0)))
    tail = F.substring(nxt, F.greatest(n - 2, F.lit(1)), 3)
    head_list = _combine(F.concat(F.array(g(_HEAD_LIST, 1)), F.split(g(_HEAD_LIST, 2), ",")), mid, F.array(tail))
    tail_list = _combine(
        F.array(g(_TAIL_LIST, 1)),
        g(_TAIL_LIST, 2),
        F.concat(F.array(g(_TAIL_LIST, 3)), F.split(g(_TAIL_LIST, 4), ",")),
    )
    return (
        F.when(tok.rlike(_TWO_LISTS), two)
        .when(tok.rlike(_HEAD_LIST), head_list)
        .when(tok.rlike(_TAIL_LIST), tail_list)
        .otherwise(F.array(tok))
    )


def expand_codes(value: Column) -> Column:
    """A cell's codes, one per line; ``'NULL'``, ``''`` and null are kept."""
    tokens = F.filter(F.split(value, r"\s+"), lambda t: t != "")
    expanded = F.array_join(F.flatten(F.transform(tokens, expand_token)), "\n")
    return F.when(value.isNull() | value.isin("NULL", ""), value).otherwise(expanded)
