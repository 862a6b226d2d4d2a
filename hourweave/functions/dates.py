"""Date and time parsing for loosely formatted source columns.

Every parser works row by row and returns NULL instead of failing, so one bad
value never spoils a column; callers route NULL results to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def packed_date(c: Column) -> Column:
    """Decode a ``yyyyMMdd`` integer or string; invalid values give NULL."""
    s = c.cast("string")
    return F.when(s.rlike(r"^\d{8}$"), F.try_to_date(s, "yyyyMMdd"))


def packed_month(c: Column) -> Column:
    """First day of a ``yyyyMM`` month; invalid values give NULL."""
    s = c.cast("string")
    return F.when(s.rlike(r"^\d{6}$"), F.try_to_date(F.concat(s, F.lit("01")), "yyyyMMdd"))


def loose_date(c: Column) -> Column:
    """Find year, month and day separated by '-', '/' or '.' anywhere in the text.

    Falls back to the whole text as ``yyyyMMdd``; anything else is NULL.
    '2024.1.5', '2024/01/05 (금)' and '20240105' all give 2024-01-05.
    """
    ymd = r"(\d{4})[-/.](\d{1,2})[-/.](\d{1,2})"
    found = F.regexp_extract(c, ymd, 0) != ""
    text = F.concat_ws(
        "-",
        F.regexp_extract(c, ymd, 1),
        F.regexp_extract(c, ymd, 2),
        F.regexp_extract(c, ymd, 3),
    )
    trimmed = F.trim(c)
    return F.when(found, F.try_to_date(text, "yyyy-M-d")).when(
        trimmed.rlike(r"^\d{8}$"), F.try_to_date(trimmed, "yyyyMMdd")
    )


def wall_clock(c: Column, pattern: str, stamp: str) -> Column:
    """A time without zone from text that matches ``pattern``, whose groups ``stamp`` puts in standard order.

    Times are never read in the session's zone, where daylight saving would
    skip or move hours; other text gives NULL.
    """
    return F.when(c.rlike(pattern), F.regexp_replace(c, pattern, stamp).try_cast("timestamp_ntz"))


# The three gate-log time formats.
SLOT_FORMATS = (
    (r"^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)$", "$1"),
    (r"^(\d{4}-\d\d-\d\d \d\d)$", "$1:00:00"),
    (r"^(\d{4})\.(\d\d)\.(\d\d)T(\d\d:\d\d)$", "$1-$2-$3 $4:00"),
)


def slot_timestamp(c: Column) -> Column:
    """Parse a car-park slot text in any of the gate-log formats, each row on its own."""
    return F.coalesce(*(wall_clock(c, *known) for known in SLOT_FORMATS))


def hour_of_slot(hhmm: Column) -> Column:
    """Hour of a packed ``HHMM`` slot, a NULL slot counted as hour 0."""
    return (F.coalesce(hhmm, F.lit(0)) / 100).cast("int")
