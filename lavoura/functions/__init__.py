"""Column expressions for cleaning and parsing raw agricultural text."""

from .dates import parse_day_first_date, parse_iso_date
from .numbers import (
    ceiling_band,
    leading_year,
    nz,
    parse_decimal_comma,
    parse_decimal_point,
    parse_int,
    parse_int_or_zero,
    r2,
    threshold_band,
    year_month_key,
)
from .text import (
    blank_to_null,
    classify_sector,
    correct_spelling,
    fold_accents,
    normalize_text,
    scrub_text,
    split_alias,
    status_match,
    strip_wrapping_quotes,
    trim_ws,
)

__all__ = [
    "blank_to_null",
    "ceiling_band",
    "classify_sector",
    "correct_spelling",
    "fold_accents",
    "leading_year",
    "normalize_text",
    "nz",
    "parse_day_first_date",
    "parse_decimal_comma",
    "parse_decimal_point",
    "parse_int",
    "parse_int_or_zero",
    "parse_iso_date",
    "r2",
    "scrub_text",
    "split_alias",
    "status_match",
    "strip_wrapping_quotes",
    "threshold_band",
    "trim_ws",
    "year_month_key",
]
