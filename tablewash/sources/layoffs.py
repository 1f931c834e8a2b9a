"""The layoff report tables: declared schemas and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# The nine report columns in table order, with their declared types.
REPORT_COLUMNS = [
    ("company", StringType()),
    ("location", StringType()),
    ("industry", StringType()),
    ("total_laid_off", IntegerType()),
    ("percentage_laid_off", StringType()),
    ("date", StringType()),
    ("stage", StringType()),
    ("country", StringType()),
    ("funds_raised_millions", IntegerType()),
]
REPORT_NAMES = [name for name, _ in REPORT_COLUMNS]
RAW_SCHEMA = StructType([StructField(n, t, True) for n, t in REPORT_COLUMNS])
# The working table adds the helper row number used while removing duplicates.
WORKING_SCHEMA = StructType(RAW_SCHEMA.fields + [StructField("row_num", IntegerType(), True)])

# Measures: a report with neither is unusable.
MEASURES = ["total_laid_off", "percentage_laid_off"]
# The partial key that finds suspected (not necessarily real) duplicates.
PARTIAL_KEY = ["company", "industry", "total_laid_off", "date"]
# The columns a retraction names to identify the report it withdraws.
RETRACTION_KEY = ["company", "location", "date", "total_laid_off"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_layoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw report table, every row and column with its declared types."""
    return read_table(spark, data_dir, "layoffs").select(
        *[f"`{n}`" for n in REPORT_NAMES])


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "layoff_batches")


def read_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "layoff_retractions")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "layoff_csv_lines")


def read_industry_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "industry_aliases")


def read_country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_aliases")


def report_columns(df: DataFrame) -> DataFrame:
    """Only the nine report columns, in table order (drops batch metadata)."""
    return df.select(*[f"`{n}`" for n in REPORT_NAMES])
