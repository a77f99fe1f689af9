"""Currency conversion to euros.

Rates are exact decimals, so amounts stay exact: a ``decimal(18,2)`` cost times a
``decimal(3,2)`` rate is a ``decimal(22,4)`` euro amount. A currency missing from the table,
including case or space variants such as ``gbp`` or ``EUR ``, converts to NULL unless the
caller asks for a failure.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Euro value of one unit of each accepted currency code (codes compared exactly).
EUR_RATES: dict[str, Decimal] = {"GBP": Decimal("1.15"), "EUR": Decimal("1.00")}

RATE_TYPE = "decimal(3,2)"


def rate_map(rates: dict[str, Decimal] | None = None) -> Column:
    rates = EUR_RATES if rates is None else rates
    pairs = []
    for code, rate in rates.items():
        pairs += [F.lit(code), F.lit(rate).cast(RATE_TYPE)]
    return F.create_map(*pairs)


def eur_rate(currency: Column | str, rates: dict[str, Decimal] | None = None) -> Column:
    """The euro rate of a currency code, NULL when the code is not in the table."""
    c = F.col(currency) if isinstance(currency, str) else currency
    return F.try_element_at(rate_map(rates), c)


def to_eur(
    cost: Column | str,
    currency: Column | str,
    rates: dict[str, Decimal] | None = None,
    on_unknown: str = "null",
) -> Column:
    """Cost in euros. ``on_unknown='error'`` fails the job on a non-NULL unknown code."""
    c = F.col(cost) if isinstance(cost, str) else cost
    cur = F.col(currency) if isinstance(currency, str) else currency
    rate = eur_rate(cur, rates)
    if on_unknown == "error":
        rate = F.when(cur.isNotNull() & rate.isNull(),
                      F.raise_error(F.concat(F.lit("unknown currency: "), cur))).otherwise(rate)
    elif on_unknown != "null":
        raise ValueError("on_unknown must be 'null' or 'error'")
    return c * rate


def is_known_currency(currency: Column | str, rates: dict[str, Decimal] | None = None) -> Column:
    return eur_rate(currency, rates).isNotNull()
