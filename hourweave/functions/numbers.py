"""Number parsing for text cells exported by hand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def loose_number(c: Column) -> Column:
    """Keep only digits, '.' and '-', then parse; anything unreadable is NULL.

    '1,234대' gives 1234.0; '-' and '' give NULL.
    """
    kept = F.regexp_replace(c, r"[^0-9.\-]", "")
    return F.when(kept.rlike(r"^-?\d+(\.\d+)?$"), kept.try_cast("double"))


def number_or_zero(c: Column) -> Column:
    """A missing or unreadable number counts as 0; so does one with separators, such as '1,234'."""
    return F.coalesce(F.nanvl(c.try_cast("double"), F.lit(0.0)), F.lit(0.0))
