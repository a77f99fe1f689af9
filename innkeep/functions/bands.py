"""Named value ranges: the routing rule of the partitioned catalogue and the age bands.

Each range has its own bound inclusivity, because the catalogue's rating axis closes
``[8, 10]`` while every other range is half-open. NULL and NaN fall in no range.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = math.inf


@dataclass(frozen=True)
class Band:
    label: str
    low: float = -INF
    high: float = INF
    low_closed: bool = True
    high_closed: bool = False

    def condition(self, c: Column) -> Column:
        cond = F.lit(True)
        if self.low != -INF:
            cond = cond & ((c >= self.low) if self.low_closed else (c > self.low))
        if self.high != INF:
            cond = cond & ((c <= self.high) if self.high_closed else (c < self.high))
        return cond


@dataclass(frozen=True)
class BandSpec:
    """An ordered set of non-overlapping ranges over one column.

    ``within`` names the ranges of another column that each range's stored rows are split by.
    """

    column: str
    bands: tuple[Band, ...]
    within: BandSpec | None = None

    def __post_init__(self) -> None:
        ordered = sorted(self.bands, key=lambda b: (b.low, not b.low_closed))
        for a, b in zip(ordered, ordered[1:]):
            touching = a.high == b.low and a.high_closed and b.low_closed
            if a.high > b.low or touching:
                raise ValueError(f"ranges {a.label!r} and {b.label!r} overlap on {self.column}")

    @property
    def labels(self) -> list[str]:
        return [b.label for b in self.bands]

    def label(self, value: Column | str | None = None) -> Column:
        """Label of the range holding the value; NULL for NULL, NaN or an uncovered value."""
        c = F.col(self.column) if value is None else (F.col(value) if isinstance(value, str) else value)
        c = F.nanvl(c.cast("double"), F.lit(None).cast("double"))
        expr = None
        for b in self.bands:
            expr = (F.when if expr is None else expr.when)(b.condition(c), F.lit(b.label))
        return expr

    def overlapping(self, low: float = -INF, high: float = INF, low_closed: bool = True,
                    high_closed: bool = False) -> list[str]:
        """Labels of the ranges that can hold a value of the interval ``low .. high``."""
        query = Band("query", low, high, low_closed, high_closed)
        out = []
        for b in self.bands:
            lo, lo_closed = max((b.low, b.low_closed), (query.low, query.low_closed),
                                key=lambda p: (p[0], not p[1]))
            hi, hi_closed = min((b.high, b.high_closed), (query.high, query.high_closed),
                                key=lambda p: (p[0], p[1]))
            if lo < hi or (lo == hi and lo_closed and hi_closed):
                out.append(b.label)
        return out

    def condition_for(self, labels: list[str], value: Column | str | None = None) -> Column:
        """Predicate on raw values equivalent to 'label in labels' (usable for pruning)."""
        c = F.col(self.column) if value is None else (F.col(value) if isinstance(value, str) else value)
        chosen = [b for b in self.bands if b.label in labels]
        cond = F.lit(False)
        for b in chosen:
            cond = cond | b.condition(c)
        return cond & ~F.isnan(c.cast("double"))


def half_open(column: str, edges: list[float], labels: list[str], within: BandSpec | None = None) -> BandSpec:
    """Consecutive half-open ranges ``[edge_i, edge_i+1)`` with open ends."""
    bounds = [-INF, *edges, INF]
    return BandSpec(column, tuple(Band(l, lo, hi) for l, lo, hi in zip(labels, bounds, bounds[1:])), within)


# Catalogue routing axes: year of issue, length in minutes, rating (the rating's 8_to_10 is closed).
RATE_BANDS = BandSpec("rate", (
    Band("less_than_5", -INF, 5),
    Band("5_to_8", 5, 8),
    Band("8_to_10", 8, 10, True, True),
    Band("more_than_10", 10, INF, False, False),
))
YEAR_BANDS = half_open(
    "year_of_issue", [1990, 2000, 2010, 2020],
    ["before_1990", "1990_2000", "2000_2010", "2010_2020", "after_2020"], within=RATE_BANDS,
)
LENGTH_BANDS = half_open(
    "length_in_minutes", [40, 90, 130],
    ["less_than_40", "40_to_90", "90_to_130", "more_than_130"],
)
CATALOGUE_AXES: tuple[BandSpec, ...] = (YEAR_BANDS, LENGTH_BANDS, RATE_BANDS)

# Age bands of the roster cleaning and the booking profile.
AGE_BANDS = half_open("age", [20, 30, 36], ["Under 20", "20-29", "30-35", "36 and above"])


def age_band(age: Column | str) -> Column:
    return AGE_BANDS.label(age)
