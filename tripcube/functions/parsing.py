"""Strict text-to-value decoders.

Every decoder returns NULL for text that is not exactly of its form, so a bad token never
fails a job (ANSI casts raise) and never slips through a lenient cast (Spark casts trim
white space and accept unpadded dates).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
COMPACT_MINUTE_TEXT = r"^[0-9]{12}\z"


def integer_text(c: Column) -> Column:
    """Integer from plain integer text; NULL for anything else (including '*' runs)."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def decimal_text(c: Column, to: str = "double") -> Column:
    """Number from plain decimal text (no exponent, no padding); NULL otherwise."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(to))


def exact_timestamp(c: Column) -> Column:
    """Wall-clock timestamp from text of the exact form yyyy-MM-dd HH:mm:ss naming a real time."""
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def compact_minute_timestamp(c: Column) -> Column:
    """Wall-clock timestamp from a 12-digit yyyyMMddHHmm token naming a real time."""
    text = F.concat_ws(
        "",
        F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"), F.substring(c, 7, 2),
        F.lit(" "), F.substring(c, 9, 2), F.lit(":"), F.substring(c, 11, 2), F.lit(":00"),
    )
    return F.when(c.rlike(COMPACT_MINUTE_TEXT), text.try_cast("timestamp_ntz"))


def whitespace_tokens(c: Column) -> Column:
    """Maximal runs of characters other than space and tab."""
    return F.regexp_extract_all(c, F.lit(r"[^ \t]+"), 0)


def empty_as_null(c: Column) -> Column:
    return F.when(c != "", c)
