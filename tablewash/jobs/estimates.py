"""Jobs that estimate the size of the cleaning work or sample reports for review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.jobs.cleaning import cleaned_layoffs
from tablewash.operators.duplicates import expand_runs
from tablewash.plans import estimates
from tablewash.sources.layoffs import REPORT_NAMES, read_layoffs

# Share of raw reports drawn for review, and the seed that makes the draw repeatable.
REVIEW_FRACTION = 0.01
REVIEW_SEED = 20230101


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per column of the raw table."""
    return estimates.approx_distinct_values(read_layoffs(spark, data_dir))


def approx_duplicate_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and the estimated share of surplus exact copies."""
    return estimates.approx_duplicate_share(read_layoffs(spark, data_dir))


def approx_laid_off_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and upper quantiles of people laid off per cleaned report."""
    return estimates.approx_quantiles(cleaned_layoffs(spark, data_dir), "total_laid_off")


def sample_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """About one percent of raw reports, drawn independently per row.

    The draw depends on a report's values and its number among equal ones, so
    it stays the same however the table is stored.
    """
    counted = read_layoffs(spark, data_dir).select(*REPORT_NAMES).groupBy(*REPORT_NAMES).count()
    rows = expand_runs(counted.withColumn("_first", F.lit(1).cast("long")), "_first", "count", 1, "_copy")
    return estimates.sample_rows(rows, REVIEW_FRACTION, REVIEW_SEED, [*REPORT_NAMES, "_copy"]).select(*REPORT_NAMES)
