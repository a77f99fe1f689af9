"""Catalogue jobs: range buckets, the partitioned catalogue, current movies and a database copy.

The catalogue is loaded in batches: batch 0 is the first full load, later batches are
appended. Three axes split it into ranges - year of issue, length and rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.bands import CATALOGUE_AXES, LENGTH_BANDS, RATE_BANDS, YEAR_BANDS, Band
from innkeep.operators.dedup import latest_per_key
from innkeep.operators.keyed import KeyedTable
from innkeep.operators.ranges import bucket_sizes, read_partitioned, read_value_range, write_partitioned
from innkeep.session import fresh_dir, use_utc
from innkeep.sources.jdbc import nan_to_null, quoted, read_query, write_table
from innkeep.sources.jdbc import read_table as read_jdbc_table
from innkeep.sources.tables import SCHEMAS, read_table

PARENT = "movies"
MOVIE_COLUMNS = ["movie_id", "movies_type", "director", "year_of_issue", "length_in_minutes", "rate"]


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "movies")


def range_buckets(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", "batch", "loaded_at",
                         YEAR_BANDS.label().alias("year_bucket"),
                         LENGTH_BANDS.label().alias("length_bucket"),
                         RATE_BANDS.label().alias("rate_bucket"))


def movie_range_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return range_buckets(_movies(spark, data_dir))


def _write_first_load(movies: DataFrame, target: str) -> None:
    write_partitioned(movies.where(F.col("batch") == 0), CATALOGUE_AXES, target, PARENT, "overwrite")


def _append_batches(spark: SparkSession, movies: DataFrame, target: str) -> None:
    """Append batches 1.. to the parent and route each row to its axis buckets.

    Batches are appended one by one in order, so an interrupted load has whole batches only. Their
    numbers are few: one for each load since the catalogue began.
    """
    for row in movies.where(F.col("batch") > 0).select("batch").distinct().orderBy("batch").collect():
        write_partitioned(movies.where(F.col("batch") == row["batch"]), CATALOGUE_AXES, target, PARENT, "append")


def _catalogue(spark: SparkSession, target: str) -> DataFrame:
    return read_partitioned(spark, target, SCHEMAS["movies"])


def movie_partitioned_write(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace the parent and every axis dataset with the first load; read all copies back."""
    target = target or fresh_dir(spark, "catalogue")
    _write_first_load(_movies(spark, data_dir), target)
    cat = _catalogue(spark, target)
    bucket = F.when(F.col("dataset") != PARENT, F.col("bucket"))
    return cat.select("dataset", bucket.alias("bucket"), *MOVIE_COLUMNS)


def load_catalogue(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    movies = _movies(spark, data_dir)
    _write_first_load(movies, target)
    _append_batches(spark, movies, target)
    return _catalogue(spark, target)


def movie_routed_append(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """First load, then the later batches appended; rows per dataset and bucket."""
    target = target or fresh_dir(spark, "catalogue")
    cat = load_catalogue(spark, data_dir, target)
    return bucket_sizes(spark, cat, CATALOGUE_AXES, PARENT)


def movie_partition_read_all(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The parent and all bucket datasets read in one pass, duplicates kept."""
    target = target or fresh_dir(spark, "catalogue")
    return load_catalogue(spark, data_dir, target).select(*MOVIE_COLUMNS)


def read_bucket_pair(spark: SparkSession, target: str) -> DataFrame:
    """Well-rated films of the 2000s: ``2000 <= year < 2010`` and ``8 <= rate <= 10``.

    The year buckets are split by rating, so the scan is pruned to one folder: year 2000_2010,
    rating 8_to_10.
    """
    decade = read_value_range(spark, target, SCHEMAS["movies"], YEAR_BANDS, 2000, 2010)
    well_rated = Band("rated", 8, 10, True, True).condition(F.col(RATE_BANDS.column))
    folders = F.col("part").isin(RATE_BANDS.overlapping(8, 10, True, True))
    return decade.where(folders & well_rated & ~F.isnan(RATE_BANDS.column)).select(*MOVIE_COLUMNS)


def movie_bucket_read(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    target = target or fresh_dir(spark, "catalogue")
    load_catalogue(spark, data_dir, target)
    return read_bucket_pair(spark, target)


def current_movies(movies: DataFrame) -> DataFrame:
    return latest_per_key(movies, ["movie_id"], "loaded_at")


def movies_current(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge all batches into the current-catalogue table; a later load of a movie wins."""
    target = target or fresh_dir(spark, "current_movies")
    table = KeyedTable(spark, target, SCHEMAS["movies"], ["movie_id"], ["loaded_at"])
    table.merge(_movies(spark, data_dir))
    return table.current()


def director_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_movies(_movies(spark, data_dir))
    rate = F.nanvl("rate", F.lit(None).cast("double"))
    return cur.groupBy("director").agg(
        F.count(F.lit(1)).alias("films"), F.count(rate).alias("rated"),
        F.avg(rate).alias("avg_rate"), F.max(rate).alias("best_rate"))


def movie_database_roundtrip(spark: SparkSession, data_dir: str, url: str, table: str = "movies",
                             properties: dict | None = None) -> DataFrame:
    """Replace a database table with the first load, append later batches, read it back.

    Returns the rows of a database-side query (``length_in_minutes >= 90``) tagged
    ``source='query'`` and the whole table tagged ``source='table'``; both reads are split into
    parallel range queries on movie_id.
    """
    cols = [*MOVIE_COLUMNS, "batch"]
    movies = nan_to_null(_movies(spark, data_dir).select(*cols))
    write_table(movies.where(F.col("batch") == 0), url, table, "overwrite", properties)
    # Later batches in one append: a table has no row order, so one job equals one per batch.
    write_table(movies.where(F.col("batch") > 0), url, table, "append", properties)
    query = f"(SELECT * FROM {table} WHERE {quoted('length_in_minutes')} >= 90) q"
    picked = read_query(spark, url, query, properties, partition_column="movie_id")
    whole = read_jdbc_table(spark, url, table, properties, partition_column="movie_id")
    norm = lambda df: df.toDF(*[c.lower() for c in df.columns]).select(*cols)
    return (norm(picked).select(F.lit("query").alias("source"), *cols)
            .unionByName(norm(whole).select(F.lit("table").alias("source"), *cols)))


_RATE = "CASE WHEN isnan(rate) THEN NULL ELSE rate END"
_YEAR_SQL = """CASE WHEN year_of_issue < 1990 THEN 'before_1990' WHEN year_of_issue < 2000 THEN '1990_2000'
       WHEN year_of_issue < 2010 THEN '2000_2010' WHEN year_of_issue < 2020 THEN '2010_2020'
       WHEN year_of_issue >= 2020 THEN 'after_2020' END"""
_LENGTH_SQL = """CASE WHEN length_in_minutes < 40 THEN 'less_than_40' WHEN length_in_minutes < 90 THEN '40_to_90'
       WHEN length_in_minutes < 130 THEN '90_to_130' WHEN length_in_minutes >= 130 THEN 'more_than_130' END"""
_RATE_SQL = f"""CASE WHEN {_RATE} < 5 THEN 'less_than_5' WHEN {_RATE} < 8 THEN '5_to_8'
       WHEN {_RATE} <= 10 THEN '8_to_10' WHEN {_RATE} > 10 THEN 'more_than_10' END"""
_COLS = ", ".join(MOVIE_COLUMNS)


def _copies_sql(where: str) -> str:
    return f"""
WITH b AS (SELECT *, {_YEAR_SQL} AS yb, {_LENGTH_SQL} AS lb, {_RATE_SQL} AS rb FROM movies WHERE {where})
SELECT 'movies' AS dataset, 'all' AS bucket, {_COLS} FROM b
UNION ALL SELECT 'year_of_issue', yb, {_COLS} FROM b WHERE yb IS NOT NULL
UNION ALL SELECT 'length_in_minutes', lb, {_COLS} FROM b WHERE lb IS NOT NULL
UNION ALL SELECT 'rate', rb, {_COLS} FROM b WHERE rb IS NOT NULL
"""


MOVIE_RANGE_BUCKETS_SQL = f"""
SELECT movie_id, batch, loaded_at, {_YEAR_SQL} AS year_bucket, {_LENGTH_SQL} AS length_bucket,
       {_RATE_SQL} AS rate_bucket
FROM movies
"""

MOVIE_PARTITIONED_WRITE_SQL = f"""
SELECT dataset, CASE WHEN dataset <> 'movies' THEN bucket END AS bucket, {_COLS} FROM ({_copies_sql("batch = 0")})
"""

MOVIE_PARTITION_READ_ALL_SQL = f"SELECT {_COLS} FROM ({_copies_sql('true')})"

MOVIE_ROUTED_APPEND_SQL = f"""
WITH labels(dataset, bucket) AS (VALUES ('movies', 'all'),
  ('year_of_issue', 'before_1990'), ('year_of_issue', '1990_2000'), ('year_of_issue', '2000_2010'),
  ('year_of_issue', '2010_2020'), ('year_of_issue', 'after_2020'),
  ('length_in_minutes', 'less_than_40'), ('length_in_minutes', '40_to_90'),
  ('length_in_minutes', '90_to_130'), ('length_in_minutes', 'more_than_130'),
  ('rate', 'less_than_5'), ('rate', '5_to_8'), ('rate', '8_to_10'), ('rate', 'more_than_10')),
 c AS (SELECT dataset, bucket, count(*) AS n FROM ({_copies_sql('true')}) GROUP BY ALL)
SELECT l.dataset, l.bucket, coalesce(c.n, 0) AS rows FROM labels l LEFT JOIN c USING (dataset, bucket)
"""

MOVIE_BUCKET_READ_SQL = f"""
SELECT {_COLS} FROM movies
WHERE year_of_issue >= 2000 AND year_of_issue < 2010 AND rate >= 8 AND rate <= 10 AND NOT isnan(rate)
"""

MOVIES_CURRENT_SQL = """SELECT * FROM movies
 QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY loaded_at DESC) = 1"""

DIRECTOR_RATING_SUMMARY_SQL = f"""
SELECT director, count(*) AS films, count({_RATE}) AS rated, avg({_RATE}) AS avg_rate, max({_RATE}) AS best_rate
FROM ({MOVIES_CURRENT_SQL}) GROUP BY director
"""

MOVIE_DATABASE_ROUNDTRIP_SQL = f"""
SELECT 'query' AS source, {_COLS}, batch FROM movies WHERE length_in_minutes >= 90
UNION ALL SELECT 'table', {_COLS}, batch FROM movies
"""
