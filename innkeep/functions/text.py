"""Text normalisation. White space means Unicode white space (no-break spaces included)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(text: Column | str) -> Column:
    """Trim surrounding white space and lower-case: 'VIP', ' vip ' and 'Vip' become 'vip'."""
    t = F.col(text) if isinstance(text, str) else text
    return F.lower(F.regexp_replace(t, r"(?U)^\s+|\s+$", ""))


def squash(text: Column | str) -> Column:
    """Trim, collapse runs of white space to one space, lower-case."""
    t = F.col(text) if isinstance(text, str) else text
    return F.lower(F.regexp_replace(F.regexp_replace(t, r"(?U)\s+", " "), r"^ | $", ""))


def number_or_null(text: Column | str) -> Column:
    """Text read as a decimal number, surrounding spaces ignored; all else is NULL ('41.0' is 41, '23d' NULL)."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"), t.try_cast("double"))
