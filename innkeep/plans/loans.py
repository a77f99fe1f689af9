"""Loan schedule jobs: the long series behind the payment chart and per-scenario totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.session import fresh_dir
from innkeep.sources.excel import read_workbooks
from innkeep.sources.store import replace_table
from innkeep.sources.tables import SCHEMAS, read_table

SCENARIO_SHEETS = ("120K", "150K", "250K", "300K")
COMPONENTS = {"principal": "principal_payment", "interest": "interest_payment"}


def scenario_series(schedules: DataFrame) -> DataFrame:
    """Two rows per schedule row: ``component`` principal and interest with its ``amount``."""
    wide = schedules.select("workbook", F.col("sheet").alias("scenario"), "month",
                            *[F.col(src).alias(name) for name, src in COMPONENTS.items()])
    return wide.unpivot(["workbook", "scenario", "month"], list(COMPONENTS), "component", "amount")


def loan_scenario_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenario_series(read_table(spark, data_dir, "loan_schedules"))


def scenario_totals(schedules: DataFrame) -> DataFrame:
    """Per workbook and sheet: months present, last month, gaps and payment totals."""
    distinct = schedules.dropDuplicates(["workbook", "sheet", "month"])
    return (distinct.groupBy("workbook", "sheet")
            .agg(F.count(F.lit(1)).alias("months"), F.max("month").alias("last_month"),
                 F.sum("principal_payment").alias("total_principal"),
                 F.sum("interest_payment").alias("total_interest"))
            .select("workbook", "sheet", "months", "last_month",
                    (F.col("last_month") - F.col("months")).cast("bigint").alias("missing_months"),
                    "total_principal", "total_interest"))


def loan_scenario_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenario_totals(read_table(spark, data_dir, "loan_schedules"))


LOAN_SCENARIO_SERIES_SQL = """
SELECT workbook, sheet AS scenario, month, 'principal' AS component, principal_payment AS amount FROM loan_schedules
UNION ALL
SELECT workbook, sheet, month, 'interest', interest_payment FROM loan_schedules
"""

LOAN_SCENARIO_TOTALS_SQL = """
SELECT workbook, sheet, count(*) AS months, max(month) AS last_month, max(month) - count(*) AS missing_months,
       CAST(sum(principal_payment) AS DECIMAL(28,2)) AS total_principal,
       CAST(sum(interest_payment) AS DECIMAL(28,2)) AS total_interest
FROM (SELECT DISTINCT * FROM loan_schedules) GROUP BY workbook, sheet
"""


def loan_workbook_load(spark: SparkSession, folder: str, target: str | None = None,
                       sheets: tuple[str, ...] = SCENARIO_SHEETS) -> DataFrame:
    """Read the scenario sheets of every workbook in ``folder`` and replace the target table."""
    target = target or fresh_dir(spark, "loan_schedules")
    schema = T.StructType([f for f in SCHEMAS["loan_schedules"].fields if f.name not in ("workbook", "sheet")])
    replace_table(read_workbooks(spark, folder, sheets, schema), target)
    return spark.read.parquet(target)
