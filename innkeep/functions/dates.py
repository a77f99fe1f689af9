"""Dates as the feeds type them.

Stay dates arrive as ``2023-07-13``, ``2023/07/13``, ``2023/7/3`` or junk. A value is a date
when the whole text is a four-digit year, a one- or two-digit month and a one- or two-digit
day joined by the same separator, '-' or '/', and the three form a real calendar date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text shapes of the accepted spellings (year, month, day; same separator twice). Year 0000
# is not a calendar year (the proleptic calendar goes from 1 BC to AD 1).
DATE_SHAPE = r"^(?!0000)[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}$"
DASHED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SLASHED = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_stay_date(text: Column | str) -> Column:
    """Text to DATE by the accepted spellings; anything else (including 2023-02-30) is NULL."""
    t = _col(text)
    parsed = F.try_to_date(F.regexp_replace(t, "/", "-"), "yyyy-M-d")
    return F.when(t.rlike(DATE_SHAPE), parsed).cast("date")


def date_spelling(text: Column | str) -> Column:
    """Spelling class of a stay date: dashed, slashed, dashed_short, slashed_short, null, invalid."""
    t = _col(text)
    valid = parse_stay_date(t).isNotNull()
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(~valid, F.lit("invalid"))
        .when(t.rlike(DASHED), F.lit("dashed"))
        .when(t.rlike(SLASHED), F.lit("slashed"))
        .when(F.instr(t, "/") > 0, F.lit("slashed_short"))
        .otherwise(F.lit("dashed_short"))
    )


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_date_of_seconds(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86400)).cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")
