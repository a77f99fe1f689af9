"""Comma-separated files: declared-schema loads with a quarantine, and all-text loads.

Files follow RFC 4180: a header line, double quotes around fields holding a separator, quote
or line break, a quote inside a field doubled, and NULL as an empty unquoted field. Lines that
do not fit the declared schema are not turned into NULLs: they are set aside, verbatim, in a
quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.session import fresh_dir
from innkeep.sources.store import check_replaceable, replace_table

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CORRUPT = "_corrupt_record"
NO_TEXT = "\u0001"  # stands for NULL while a line is parsed; text files don't hold it

_COMMON = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str, timestamp_format: str = ISO_TIMESTAMP) -> None:
    """Write with a header; text is kept exactly, including surrounding spaces."""
    check_replaceable(df.sparkSession, path)
    (df.write.mode("overwrite").options(**_COMMON)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampFormat", timestamp_format).option("nullValue", "")
     .csv(path))


def read_csv_declared(spark: SparkSession, path: str, schema: T.StructType, quarantine: str,
                      timestamp_format: str = ISO_TIMESTAMP, multiline: bool = False,
                      staging: str | None = None) -> DataFrame:
    """Rows of every file under ``path`` typed by ``schema``; misfit lines go to ``quarantine``.

    The header must name the schema's columns in their order; a file with others fails the read.
    The files are parsed once into a staging table split by a ``_bad`` flag; the good rows
    are returned from it and the bad lines are copied, verbatim, to ``quarantine``.
    """
    staging = staging or fresh_dir(spark, "csv_staging")
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    parsed = (spark.read.options(**_COMMON).schema(with_corrupt)
              .option("enforceSchema", "false").option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
              .option("timestampFormat", timestamp_format).option("multiLine", str(multiline).lower())
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .csv(path))
    replace_table(parsed.withColumn("_file", F.input_file_name()).withColumn("_bad", F.col(CORRUPT).isNotNull()),
                  staging, ["_bad"])
    staged = spark.read.schema(T.StructType(list(with_corrupt.fields) + [
        T.StructField("_file", T.StringType()), T.StructField("_bad", T.BooleanType())])).parquet(staging)
    replace_table(staged.where(F.col("_bad")).select(F.col("_file").alias("file"), F.col(CORRUPT).alias("line")),
                  quarantine)
    return staged.where(~F.col("_bad")).select(*schema.fieldNames())


def read_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 0.1) -> DataFrame:
    """Types inferred from a sample of the rows; an empty field is NULL. For exploration only -
    scheduled jobs declare their schema (``read_csv_declared``)."""
    return (spark.read.options(**_COMMON).option("inferSchema", "true")
            .option("samplingRatio", sampling_ratio).csv(path))


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Every column as text, named by the header line; values kept verbatim.

    An empty field is NULL, an empty one in quotes is empty text. Large files are split among tasks,
    unless ``multiline`` says that quoted fields hold line breaks.
    """
    return (spark.read.options(**_COMMON).option("inferSchema", "false").option("nullValue", NO_TEXT)
            .option("multiLine", str(multiline).lower())
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
