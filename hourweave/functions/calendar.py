"""Day-type rules.  Holidays come from the calendar table, never from code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python-style weekday numbers (Monday 0) and their short names.
WEEKDAY_NAMES = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def weekday_num(d: Column) -> Column:
    """Monday 0 ... Sunday 6."""
    return F.weekday(d)


def is_weekend(d: Column) -> Column:
    return F.weekday(d) >= 5


def rest_or_work(d: Column, is_holiday: Column) -> Column:
    """'rest' on Saturday, Sunday or a listed holiday, else 'work'."""
    return F.when(is_weekend(d) | F.coalesce(is_holiday, F.lit(False)), "rest").otherwise("work")


def weekend_or_weekday(d: Column, is_holiday: Column) -> Column:
    """The same rule with the labels 'weekend' and 'weekday'."""
    return F.when(is_weekend(d) | F.coalesce(is_holiday, F.lit(False)), "weekend").otherwise("weekday")


def weekday_name(d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.weekday(d) + 1)
