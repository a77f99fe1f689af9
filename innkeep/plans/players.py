"""Player roster jobs: cleaning, age bands, null census and club counts.

Cleaning keeps a fixed order: drop the contract columns, drop rows with a NULL in any
remaining column, lower-case the club, then remove exact duplicates - so rows that differ
only in club case collapse - and finally band the age read as a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.bands import age_band
from innkeep.functions.text import number_or_null
from innkeep.operators.census import null_census
from innkeep.session import fresh_dir
from innkeep.sources.excel import load_inferred
from innkeep.sources.store import replace_table
from innkeep.sources.tables import read_table

CONTRACT_COLUMNS = ("joined", "contract_valid_until")


def clean(players: DataFrame, drop: tuple[str, ...] = CONTRACT_COLUMNS, lower: str = "club",
          age: str = "age") -> DataFrame:
    kept = players.drop(*drop).na.drop(how="any")
    return (kept.withColumn(lower, F.lower(lower)).dropDuplicates()
            .withColumn("age_group", age_band(number_or_null(age))))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_table(spark, data_dir, "players"))


def clean_players(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace the cleaned roster table; also write its age-group counts and null census."""
    target = target or fresh_dir(spark, "players_clean")
    replace_table(_clean(spark, data_dir), target + "/roster")
    cleaned = spark.read.parquet(target + "/roster")
    replace_table(age_group_counts(cleaned), target + "/age_group_counts")
    replace_table(null_census(cleaned), target + "/null_census")
    return cleaned


def age_group_counts(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("age_group").agg(F.count(F.lit(1)).alias("count"))


def player_age_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_group_counts(_clean(spark, data_dir))


def player_null_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_census(_clean(spark, data_dir))


def players_raw_null_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_census(read_table(spark, data_dir, "players"))


def club_player_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir).groupBy("club").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("player_id").alias("players"))


def cleaned_players_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` cleaned rows by player_id (text, code point order), then name, then club."""
    return _clean(spark, data_dir).orderBy("player_id", "name", "club").limit(n)


def roster_workbook_types(spark: SparkSession, folder: str, target: str | None = None, sheet: str = "Sheet1",
                          first_column: int = 0, last_column: int = 99) -> DataFrame:
    """Replace the raw roster table with the workbooks in ``folder``, whose column types nobody declared;
    report the type found for each column."""
    return load_inferred(spark, folder, sheet, target or fresh_dir(spark, "roster"), first_column, last_column)


CLEAN_PLAYERS_SQL = """
SELECT *, CASE WHEN a < 20 THEN 'Under 20' WHEN a < 30 THEN '20-29' WHEN a < 36 THEN '30-35'
               WHEN a >= 36 THEN '36 and above' END AS age_group
FROM (SELECT DISTINCT player_id, name, age, nationality, lower(club) AS club, position, overall,
             CASE WHEN isnan(TRY_CAST(trim(age) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(age) AS DOUBLE) END AS a
      FROM players
      WHERE player_id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND nationality IS NOT NULL
        AND club IS NOT NULL AND position IS NOT NULL AND overall IS NOT NULL)
"""
CLEANED_COLUMNS = "player_id, name, age, nationality, club, position, overall, age_group"

CLEAN_PLAYERS_ONLY_SQL = f"SELECT {CLEANED_COLUMNS} FROM ({CLEAN_PLAYERS_SQL})"

PLAYER_AGE_GROUP_COUNTS_SQL = f"SELECT age_group, count(*) AS count FROM ({CLEAN_PLAYERS_SQL}) GROUP BY 1"

PLAYER_NULL_CENSUS_SQL = f"""
SELECT col_name, null_count FROM (
  SELECT count(*) FILTER (WHERE player_id IS NULL) AS player_id, count(*) FILTER (WHERE name IS NULL) AS name,
         count(*) FILTER (WHERE age IS NULL) AS age, count(*) FILTER (WHERE nationality IS NULL) AS nationality,
         count(*) FILTER (WHERE club IS NULL) AS club, count(*) FILTER (WHERE position IS NULL) AS position,
         count(*) FILTER (WHERE overall IS NULL) AS overall, count(*) FILTER (WHERE age_group IS NULL) AS age_group
  FROM ({CLEAN_PLAYERS_SQL})) UNPIVOT (null_count FOR col_name IN (COLUMNS(*)))
"""

PLAYERS_RAW_NULL_CENSUS_SQL = """
SELECT col_name, null_count FROM (
  SELECT count(*) FILTER (WHERE player_id IS NULL) AS player_id, count(*) FILTER (WHERE name IS NULL) AS name,
         count(*) FILTER (WHERE age IS NULL) AS age, count(*) FILTER (WHERE nationality IS NULL) AS nationality,
         count(*) FILTER (WHERE club IS NULL) AS club, count(*) FILTER (WHERE position IS NULL) AS position,
         count(*) FILTER (WHERE overall IS NULL) AS overall, count(*) FILTER (WHERE joined IS NULL) AS joined,
         count(*) FILTER (WHERE contract_valid_until IS NULL) AS contract_valid_until
  FROM players) UNPIVOT (null_count FOR col_name IN (COLUMNS(*)))
"""

CLUB_PLAYER_COUNTS_SQL = f"""
SELECT club, count(*) AS rows, count(DISTINCT player_id) AS players FROM ({CLEAN_PLAYERS_SQL}) GROUP BY 1
"""

CLEANED_PLAYERS_PREVIEW_SQL = f"""
SELECT {CLEANED_COLUMNS} FROM ({CLEAN_PLAYERS_SQL})
ORDER BY player_id COLLATE "binary", name COLLATE "binary", club COLLATE "binary" LIMIT 5
"""
