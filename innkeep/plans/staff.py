"""Normalisation of the flat staff assignment sheet into 2NF and 3NF relations.

Each relation is the distinct projection of the sheet onto its columns (NULL equal to NULL).
``dependency_violations`` finds the ids whose dependent facts disagree, i.e. where the
projections would not join back to the sheet losslessly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.operators.dependencies import find_dependencies
from innkeep.session import fresh_dir
from innkeep.sources.store import replace_table
from innkeep.sources.tables import read_table

RELATIONS: dict[str, tuple[str, ...]] = {
    "employees_2nf": ("employee_id", "name", "age", "city"),
    "employee_jobs_2nf": ("employee_id", "job_id", "job_title"),
    "jobs_3nf": ("job_id", "job_title"),
    "employee_jobs_3nf": ("employee_id", "job_id"),
}


def project_relation(sheet: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    return sheet.select(*cols).distinct()


def _write_relation(spark: SparkSession, data_dir: str, relation: str, target: str | None) -> DataFrame:
    target = target or fresh_dir(spark, relation)
    sheet = read_table(spark, data_dir, "staff_assignments")
    replace_table(project_relation(sheet, RELATIONS[relation]), target)
    return spark.read.parquet(target)


def staff_employees_2nf(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return _write_relation(spark, data_dir, "employees_2nf", target)


def staff_employee_jobs_2nf(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return _write_relation(spark, data_dir, "employee_jobs_2nf", target)


def staff_jobs_3nf(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return _write_relation(spark, data_dir, "jobs_3nf", target)


def staff_employee_jobs_3nf(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return _write_relation(spark, data_dir, "employee_jobs_3nf", target)


def dependency_violations(sheet: DataFrame) -> DataFrame:
    """``(kind, id, variants)`` for job ids with several titles and employees with several fact tuples."""
    def check(kind: str, key: str, deps: list[str]) -> DataFrame:
        return (sheet.select(key, *deps).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("variants"))
                .where("variants > 1").select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "variants"))
    return check("job", "job_id", ["job_title"]).unionByName(
        check("employee", "employee_id", ["name", "age", "city"]))


def staff_dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return dependency_violations(read_table(spark, data_dir, "staff_assignments"))


def staff_dependency_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the sheet that determine others, despite gaps and typing errors in up to 2 % of its rows.

    ``operators.dependencies.third_normal_form`` tells the relations that follow.
    """
    found = find_dependencies(read_table(spark, data_dir, "staff_assignments"))
    return spark.createDataFrame([(",".join(names), column, n) for (names, column), n in found.items()],
                                 "determinant string, dependent string, exceptions long")


STAFF_EMPLOYEES_2NF_SQL = "SELECT DISTINCT employee_id, name, age, city FROM staff_assignments"
STAFF_EMPLOYEE_JOBS_2NF_SQL = "SELECT DISTINCT employee_id, job_id, job_title FROM staff_assignments"
STAFF_JOBS_3NF_SQL = "SELECT DISTINCT job_id, job_title FROM staff_assignments"
STAFF_EMPLOYEE_JOBS_3NF_SQL = "SELECT DISTINCT employee_id, job_id FROM staff_assignments"
STAFF_DEPENDENCY_VIOLATIONS_SQL = """
SELECT 'job' AS kind, job_id AS id, count(*) AS variants
FROM (SELECT DISTINCT job_id, job_title FROM staff_assignments) GROUP BY job_id HAVING count(*) > 1
UNION ALL
SELECT 'employee', employee_id, count(*)
FROM (SELECT DISTINCT employee_id, name, age, city FROM staff_assignments) GROUP BY employee_id HAVING count(*) > 1
"""
