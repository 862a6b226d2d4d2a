"""Name normalisation shared by every job that matches sites across tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bracketed qualifiers such as a line number, in ASCII or full-width brackets.
_BRACKETED = r"\([^)]*\)|\[[^\]]*\]|（[^）]*）"
# Java regex with UNICODE_CHARACTER_CLASS so that \s also matches U+3000 and U+00A0.
_ANY_SPACE = r"(?U)\s+"
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# The station suffix removed from every station name.
STATION_SUFFIX = "역"


def strip_whitespace(c: Column) -> Column:
    """Remove every Unicode white-space character."""
    return F.regexp_replace(c, _ANY_SPACE, "")


def trim_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner spaces and case."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def station_key(c: Column) -> Column:
    """Normalised station key: bracketed text, all white space and every station suffix removed.

    Raw ridership files spell a station differently between years (with or
    without the suffix, with a bracketed line, with inner or full-width spaces);
    the key makes those spellings meet.
    """
    no_brackets = F.regexp_replace(c, _BRACKETED, "")
    return F.regexp_replace(strip_whitespace(no_brackets), STATION_SUFFIX, "")
