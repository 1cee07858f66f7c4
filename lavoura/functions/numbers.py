"""Number parsing and arithmetic expressions.

ANSI mode makes plain casts throw on junk, so every parse validates the text
with a regular expression first and only then casts.  Nothing here leaves
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import as_col, trim_ws

_DECIMAL_COMMA = r"^-?[0-9]+(,[0-9]+)?$"
_DECIMAL_POINT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+(\.0*)?$"


def parse_decimal_comma(col: Column) -> Column:
    """Parse ``1,50`` style text (comma as decimal mark, no thousands) to double.

    The trimmed text must be an optional minus, digits and at most one comma
    followed by digits; anything else, thousand separators included, is null.
    """
    col = as_col(col)
    t = trim_ws(col)
    return F.when(t.rlike(_DECIMAL_COMMA), F.regexp_replace(t, ",", ".").cast("double"))


def parse_decimal_point(col: Column) -> Column:
    """Parse plain decimal text with a point to double; ``NaN``, ``-`` and junk are null."""
    col = as_col(col)
    t = trim_ws(col)
    return F.when(t.rlike(_DECIMAL_POINT), t.cast("double"))


def parse_int(col: Column) -> Column:
    """Parse integer text (``2024`` or ``2024.0``) to int; anything else is null."""
    col = as_col(col)
    t = trim_ws(col)
    return F.when(t.rlike(_INTEGER), F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("int"))


def parse_int_or_zero(col: Column) -> Column:
    """As :func:`parse_int`, with invalid or empty text giving 0."""
    col = as_col(col)
    return F.coalesce(parse_int(col), F.lit(0))


def leading_year(col: Column) -> Column:
    """Integer before the first ``/`` of a crop year: ``2023/24`` gives 2023."""
    col = as_col(col)
    head = trim_ws(F.substring_index(col, "/", 1))
    return F.when(head.rlike(r"^[0-9]+$"), head.try_cast("int"))


def year_month_key(year: Column, month: Column) -> Column:
    """``YYYY-MM`` text of a year and month."""
    return F.format_string("%04d-%02d", year, month)


def r2(col: Column) -> Column:
    """Round half up to two places: ``floor(x * 100 + 0.5) / 100``."""
    col = as_col(col)
    return F.floor(col * 100 + 0.5) / 100


def nz(col: Column) -> Column:
    """Null when the value is zero (the value otherwise)."""
    col = as_col(col)
    return F.nullif(col, F.lit(0))


def threshold_band(col: Column, bands: list[tuple[float, str]], default: str | None) -> Column:
    """Label of the first ``(lower bound, label)`` whose bound ``col`` reaches.

    Bands are tried in the given order with ``>=``; ``default`` applies when
    none matches and the value is not null.  Null gives null.
    """
    col = as_col(col)
    expr = None
    for bound, label in bands:
        cond = col >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if default is not None:
        expr = expr.when(col.isNotNull(), F.lit(default))
    return expr


def ceiling_band(col: Column, bands: list[tuple[float, str]], default: str) -> Column:
    """Label of the first ``(upper bound, label)`` with ``col <= bound``, else ``default``."""
    col = as_col(col)
    expr = None
    for bound, label in bands:
        cond = col <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(col.isNotNull(), F.lit(default))
