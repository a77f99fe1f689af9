"""Which columns of a table determine which others, exceptions allowed, and the relations that follow.

Column sets are searched level by level. Counts of distinct rows rule most candidates out: a set that
determines a column has hardly fewer combinations than the set with that column. Only what is left
needs the exact number of exceptions. Sets above one that already determines the column are never looked at.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.sources.store import written

Dependency = tuple[tuple[str, ...], str]


def _combined(rows: DataFrame, sets: Sequence[Sequence[str]]) -> DataFrame:
    """Rows for each distinct combination of each set's values: ``set`` (its number), all columns, ``n``."""
    masked = [F.struct(F.lit(k).alias("set"), *[(F.col(c) if c in names else F.lit(None).cast(t)).alias(c) for c, t in rows.dtypes])
              for k, names in enumerate(sets)]
    return rows.select(F.explode(F.array(*masked)).alias("m")).groupBy("m").agg(F.count("*").alias("n")).select("m.*", "n")


def _distinct_counts(rows: DataFrame, sets: Sequence[tuple[str, ...]]) -> dict[tuple[str, ...], int]:
    found = _combined(rows, sets).groupBy("set").count().collect() if sets else []
    return {sets[r["set"]]: r["count"] for r in found}


def _exceptions(rows: DataFrame, candidates: Sequence[Dependency]) -> dict[Dependency, int]:
    """Fewest rows to leave out, so that rows equal in the set are equal in the column."""
    if not candidates:
        return {}
    dependent = F.element_at(F.array(*[F.lit(column) for _, column in candidates]), F.col("set") + 1)
    columns = [F.when(dependent != c, F.col(c)).alias(c) for c in rows.columns]
    usual = (_combined(rows, [(*names, column) for names, column in candidates]).select("set", *columns, "n")
             .groupBy("set", *rows.columns).agg(F.max("n").alias("most"), F.sum("n").alias("all")))
    found = usual.groupBy("set").agg(F.sum(F.col("all") - F.col("most")).alias("out")).collect()
    return {candidates[r["set"]]: r["out"] for r in found}


def find_dependencies(table: DataFrame, percent: int = 2) -> dict[Dependency, int]:
    """Minimal sets of columns that determine another column, with the number of exceptions.

    Repeated rows count once. Values compare exactly, and NULL equals itself. At most ``percent`` of the
    distinct rows may be exceptions. An empty table has no dependencies.
    """
    rows = written(table.distinct(), "distinct_rows")
    total, sizes, found = rows.count(), {}, {}
    if not total:
        return {}
    columns = rows.columns

    def in_order(names: Iterable[str]) -> tuple[str, ...]:
        return tuple(c for c in columns if c in names)

    for width in range(1, len(columns)):
        candidates = [(names, column) for names in combinations(columns, width) for column in columns
                      if column not in names and not any(column == c and set(part) <= set(names) for part, c in found)]
        if not candidates:
            break
        wanted = {in_order(s) for names, column in candidates for s in (names, (*names, column))} - sizes.keys()
        unique = [set(names) for names, n in sizes.items() if n == total]
        sizes |= {s: total for s in wanted if any(u <= set(s) for u in unique)}
        sizes |= _distinct_counts(rows, sorted(wanted - sizes.keys()))
        least = {c: sizes[in_order((*c[0], c[1]))] - sizes[c[0]] for c in candidates}  # exceptions at least
        found |= {c: 0 for c, n in least.items() if n == 0}
        open_ones = [c for c, n in least.items() if n and 100 * n <= percent * total]
        found |= {c: n for c, n in _exceptions(rows, open_ones).items() if 100 * n <= percent * total}
    return found


def closure(names: Iterable[str], dependencies: Iterable[Dependency]) -> set[str]:
    """All columns that these ones determine, directly or not."""
    known, dependencies = set(names), list(dependencies)
    while more := {column for part, column in dependencies if column not in known and known.issuperset(part)}:
        known |= more
    return known


def third_normal_form(columns: Sequence[str], dependencies: Iterable[Dependency]) -> list[tuple[str, ...]]:
    """Relations in third normal form that keep the dependencies and join back to the table.

    Dependencies that follow from others are dropped. Each remaining set forms a relation with the columns it
    determines, and a key of the whole table one more, unless a relation holds it already.
    """
    needed = sorted(set(dependencies), key=lambda d: (-len(d[0]), [columns.index(c) for c in (*d[0], d[1])]))
    for dependency in list(needed):
        others = [d for d in needed if d != dependency]
        if dependency[1] in closure(dependency[0], others):
            needed = others
    relations = {names: {*names, *(c for part, c in needed if part == names)} for names, _ in needed}
    key = set(columns)
    for column in reversed(columns):
        if closure(key - {column}, needed) >= set(columns):
            key.remove(column)
    sets = [*relations.values(), key]
    kept = [s for k, s in enumerate(sets) if not any(s < other or s == other and k > j for j, other in enumerate(sets))]
    return [tuple(c for c in columns if c in s) for s in kept]
