"""Streaming jobs over the delivered batches and the export lines.

Each job streams the table's Parquet file with Structured Streaming until all
available data is processed, then returns the sink's result.  A file stream
lists a folder or a glob, so a table stored as one file is named by a glob that
matches only that file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.jobs.cleaning import cleaned_sql
from tablewash.jobs.inspect import profile_sql
from tablewash.streaming import batches as streams
from tablewash.sources.layoffs import table_path
from tablewash.sources.workspace import run_dir


def _source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    one_file = path[: -len(".parquet")] + "[.]parquet"
    return streams.file_stream(spark, one_file, schema)


def stream_batch_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct batches received per day, counted as batches stream in."""
    return streams.daily_counts(_source(spark, data_dir, "layoff_batches"),
                                run_dir(spark, "stream_batch_daily_counts"))


DAILY_ARRIVALS_SQL = """
SELECT timezone('UTC', received_at)::DATE AS day, count(*)::BIGINT AS n_rows,
       count(DISTINCT batch_id)::BIGINT AS n_batches
FROM layoff_batches GROUP BY 1
"""


def stream_profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A running NULL and blank profile of delivered reports."""
    return streams.profile_nulls(_source(spark, data_dir, "layoff_batches"),
                                 run_dir(spark, "stream_profile_nulls"))


BATCH_NULL_PROFILE_SQL = profile_sql("layoff_batches")


def stream_dedupe_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct delivered report once, with its first arrival."""
    return streams.dedupe_reports(_source(spark, data_dir, "layoff_batches"),
                                  run_dir(spark, "stream_dedupe_batches"))


FIRST_ARRIVALS_SQL = """
SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, country,
       funds_raised_millions, min(received_at) AS first_received_at,
       arg_min(batch_id, (received_at, batch_id)) AS first_batch_id
FROM layoff_batches
GROUP BY ALL
"""


def stream_load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines parsed as they land, bad lines quarantined."""
    return streams.load_csv(_source(spark, data_dir, "layoff_csv_lines"), run_dir(spark, "stream_load_csv"))


def stream_clean_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """A cleaned table of everything delivered, kept current as batches stream in."""
    return streams.clean_batches(_source(spark, data_dir, "layoff_batches"),
                                 run_dir(spark, "stream_clean_batches"))


CLEANED_BATCHES_SQL = cleaned_sql(
    "SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, country, "
    "funds_raised_millions FROM layoff_batches")
