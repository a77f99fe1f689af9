"""The usual routes of tickets: sequences of statuses that many of them go through."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.plans.tickets import KEY, ORDER
from innkeep.session import use_utc
from innkeep.sources.store import written
from innkeep.sources.tables import read_table

LONGEST = 6
TICKETS_A_TASK = 20_000
AT_ONCE = 100_000  # places that a task follows in one step


def frequent_paths(log: DataFrame, percent: float = 1, longest: int = LONGEST) -> DataFrame:
    """Paths of one to ``longest`` statuses that at least ``percent`` of all tickets follow, detours allowed.

    Returns ``status_1`` and so on, NULL after the path's end, and ``tickets``. Rows count once, in order
    of status time; those without time or status only add to the number of tickets. Only frequent paths are
    made longer. Each length is one pass in which tasks count an even share of the tickets, so that only
    counts are shuffled. Spark's driver holds the frequent paths, which don't become more with more tickets.
    """
    spark = log.sparkSession
    steps = log.distinct().groupBy(*KEY).agg(F.array_sort(F.collect_list(
        F.when(F.col("status_time").isNotNull() & F.col("status").isNotNull(), F.struct(*ORDER)))).alias("steps"))
    tickets = written(steps.select(F.col("steps.status").alias("sequence")), "status_sequences")
    total = tickets.count()
    enough = max(-(-total * percent // 100), 1)
    common = (tickets.select(F.explode(F.array_distinct("sequence")).alias("status")).groupBy("status").count()
              .where(F.col("count") >= enough).orderBy("status").collect())
    statuses = [r["status"] for r in common]
    paths, found = [(s,) for s in statuses], [((r["status"],), r["count"]) for r in common]
    # Statuses as numbers from 1; 0 ends a ticket.
    number = F.transform("sequence", lambda s: F.array_position(F.array(*map(F.lit, statuses)), s).cast("int"))
    routes = (tickets.select(F.concat(F.filter(number, lambda n: n > 0), F.array(F.lit(0))).alias("route"))
              .repartition(total // TICKETS_A_TASK + 1))
    frequent = [np.arange(len(statuses))]
    while paths and len(frequent) < longest:
        counts = (routes.mapInArrow(_longer_paths(frequent, len(statuses)), "path long, tickets long").groupBy("path")
                  .agg(F.sum("tickets").alias("tickets")).where(F.col("tickets") >= enough).orderBy("path").collect())
        paths = [(*paths[r["path"] // len(statuses)], statuses[r["path"] % len(statuses)]) for r in counts]
        found += zip(paths, (r["tickets"] for r in counts))
        frequent.append(np.array([r["path"] for r in counts], dtype=np.int64))
    names = [f"status_{k + 1}" for k in range(longest)]
    return spark.createDataFrame([(*path, *[None] * (longest - len(path)), n) for path, n in found],
                                 ", ".join(f"{name} string" for name in names) + ", tickets long")


def _longer_paths(frequent: list[np.ndarray], statuses: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the tickets that follow a longest path of ``frequent`` and then one more status.

    A path's number is its place among the frequent paths one status shorter, times ``statuses``, plus its last status.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, shorter = [], 1
        for paths in frequent:
            places.append(np.full(shorter * statuses, -1))
            places[-1][paths], shorter = np.arange(len(paths)), len(paths)
        totals = np.zeros(shorter * statuses, dtype=np.int64)
        for batch in batches:
            steps = batch.column(0).flatten().to_numpy()
            ends = np.flatnonzero(steps == 0)
            here = np.arange(len(steps))
            end = ends[np.searchsorted(ends, here)]
            after = np.zeros((len(steps), statuses), dtype=np.int32)  # the place after the next such status, 0 if none follows
            for s in range(statuses):
                such = np.append(np.flatnonzero(steps == s + 1), len(steps))
                following = such[np.searchsorted(such, here)]
                after[:, s] = np.where(following < end, following + 1, 0)
            open_paths = [(0, np.zeros(len(ends), dtype=np.int64), np.append(0, ends[:-1] + 1))]
            while open_paths:
                length, path, at = open_paths.pop()
                if len(at) > AT_ONCE:
                    open_paths += [(length, path[AT_ONCE:], at[AT_ONCE:]), (length, path[:AT_ONCE], at[:AT_ONCE])]
                    continue
                row, status = np.nonzero(after[at])
                longer = path[row] * statuses + status
                if length == len(frequent):
                    totals += np.bincount(longer, minlength=len(totals))
                    continue
                place = places[length][longer]
                kept = place >= 0
                if kept.any():
                    open_paths.append((length + 1, place[kept], after[at[row[kept]], status[kept]]))
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["path", "tickets"])
    return count


def ticket_frequent_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return frequent_paths(read_table(spark, data_dir, "ticket_log"))
