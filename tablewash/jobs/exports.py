"""Jobs that start from the source's raw export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.plans import cleaning
from tablewash.plans.exports import load_exports
from tablewash.sources.layoffs import REPORT_NAMES, read_csv_lines
from tablewash.sources.tables import write_table
from tablewash.sources.workspace import run_dir


def load_layoff_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every good export line as a typed report; bad lines quarantined with a reason."""
    return load_exports(read_csv_lines(spark, data_dir), run_dir(spark, "load_layoff_csv")).reports


def clean_layoff_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines parsed, then cleaned like the raw report table; cleaned table written."""
    run = run_dir(spark, "clean_layoff_exports")
    loaded = load_exports(read_csv_lines(spark, data_dir), run)
    cleaned = cleaning.clean_layoffs(loaded.reports.select(*REPORT_NAMES))
    return write_table(cleaned, f"{run}/cleaned")
