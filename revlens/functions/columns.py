"""Column expressions shared by the operators.

All of these return plain ``Column`` objects built from Spark built-ins, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "<null>"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_trim(c: str | Column) -> Column:
    """Lower-case and strip leading and trailing spaces; NULL stays NULL."""
    return F.lower(F.trim(col_(c)))


def upper_trim(c: str | Column) -> Column:
    """Upper-case and strip leading and trailing spaces; NULL stays NULL."""
    return F.upper(F.trim(col_(c)))


def months_between_calendar(start: str | Column, end: str | Column) -> Column:
    """Calendar months crossed from ``start`` to ``end``.

    ``12*(year(end)-year(start)) + month(end)-month(start)``: Jan 31 to Feb 1
    is one month, Jan 1 to Jan 31 is zero.
    """
    s, e = col_(start), col_(end)
    return (F.lit(12) * (F.year(e) - F.year(s)) + F.month(e) - F.month(s)).cast("int")


def safe_ratio(num: str | Column, den: str | Column, default=None) -> Column:
    """``num / den`` when ``den`` is positive, else ``default`` (NULL by default)."""
    n, d = col_(num), col_(den)
    fallback = F.lit(default) if not isinstance(default, Column) else default
    return F.when(d > 0, n.cast("double") / d.cast("double")).otherwise(fallback.cast("double"))


def nonzero_ratio(num: str | Column, den: str | Column, default=None) -> Column:
    """``num / den`` unless ``den`` is NULL or zero, else ``default``."""
    n, d = col_(num), col_(den)
    fallback = F.lit(default) if not isinstance(default, Column) else default
    return F.when(d != 0, n.cast("double") / d.cast("double")).otherwise(fallback.cast("double"))


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the values joined by '-', NULL written '<null>'."""
    parts = [F.coalesce(col_(c).cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round half away from zero (Spark's ``round`` on the decimal value)."""
    return F.round(col_(c).cast("double"), digits)


def sorted_join(values: Column, sep: str = ", ") -> Column:
    """Join a set of strings sorted by code point; NULL when the set is empty."""
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), sep))


def plain_decimal(c: str | Column) -> Column:
    """Parse text holding a plain decimal numeral to double, anything else NULL.

    Spaces around the numeral are ignored.  Accepted: an optional sign, then
    digits with an optional point-and-digits fraction ('12', '12.0'), or a
    bare fraction ('.5').  Thousands separators ('1,234.50'), words ('n/a')
    and empty strings give NULL.
    """
    t = F.trim(col_(c))
    ok = t.rlike(r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$")
    return F.when(ok, t.try_cast("double"))


def first_match(*pairs, otherwise=None) -> Column:
    """CASE WHEN chain: ``first_match((cond, value), ..., otherwise=v)``."""
    expr = None
    for cond, value in pairs:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if otherwise is not None:
        expr = expr.otherwise(otherwise if isinstance(otherwise, Column) else F.lit(otherwise))
    return expr
