"""Data-quality census across every raw input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep.operators.census import tables_census
from innkeep.sources.tables import RAW_TABLES, SCHEMAS, read_table


def all_tables_null_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(table_name, col_name, rows, null_count)`` for every column of every raw table."""
    return tables_census({t: read_table(spark, data_dir, t) for t in RAW_TABLES})


def _table_census_sql(table: str) -> str:
    cols = SCHEMAS[table].fieldNames()
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS col_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count FROM {table}" for c in cols)


# One SELECT per table and column over the raw tables.
ALL_TABLES_NULL_CENSUS_SQL = "\nUNION ALL ".join(_table_census_sql(t) for t in RAW_TABLES)
