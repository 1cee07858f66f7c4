"""Date parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import as_col, trim_ws


def parse_day_first_date(col: Column) -> Column:
    """Parse ``dd/mm/yyyy`` text, else ISO ``yyyy-mm-dd``; junk and impossible dates are null.

    The text is matched against each layout before ``try_to_date`` so that
    partial matches (``2023-11-27T10``) do not slip through.
    """
    col = as_col(col)
    t = trim_ws(col)
    day_first = F.when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(t, "d/M/yyyy"))
    iso = F.when(t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(t, "yyyy-M-d"))
    return F.coalesce(day_first, iso)


def parse_iso_date(col: Column) -> Column:
    """Parse ISO ``yyyy-mm-dd`` text to a date; anything else is null."""
    col = as_col(col)
    t = trim_ws(col)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
