"""Jobs that set up the tables the cleaning works in.

Tables are written under a fresh folder of the shared checkpoint location for
each run (see :mod:`tablewash.sources.workspace`); the raw table is only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.operators.standardize import standardize_by_prefix
from tablewash.sources import tables
from tablewash.sources.layoffs import REPORT_NAMES, WORKING_SCHEMA, read_batches, read_layoffs
from tablewash.sources.workspace import run_dir


def stage_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """A staging clone of the raw table: same schema, every row, written as a new table."""
    return tables.stage_copy(read_layoffs(spark, data_dir), f"{run_dir(spark, 'stage_copy')}/staging")


def load_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The working table created from declared types (with row_num) and loaded by position."""
    path = f"{run_dir(spark, 'load_typed_table')}/working"
    return tables.load_typed_table(read_layoffs(spark, data_dir), path, WORKING_SCHEMA)


WORKING_ROWS_SQL = "SELECT *, NULL::INTEGER AS row_num FROM layoffs"


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered batch reports appended to an empty working table under a column list."""
    path = f"{run_dir(spark, 'insert_select')}/working"
    tables.create_table(spark, path, WORKING_SCHEMA)
    batches = read_batches(spark, data_dir).select(*[f"`{c}`" for c in REPORT_NAMES])
    return tables.insert_select(batches, path, REPORT_NAMES)


BATCH_ROWS_IN_WORKING_TABLE_SQL = f"""
SELECT {', '.join(REPORT_NAMES)}, NULL::INTEGER AS row_num FROM layoff_batches
"""


def reset_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a spoiled working table from the raw data.

    The working table is first spoiled the way an over-broad update spoils it
    (every industry starting with 'crypto' rewritten), then reset twice; the
    result is the raw rows either way.
    """
    raw = read_layoffs(spark, data_dir)
    path = f"{run_dir(spark, 'reset_stage')}/working"
    tables.stage_copy(standardize_by_prefix(raw, "industry", "crypto", "crypto"), path)
    tables.reset_stage(raw, path)
    return tables.reset_stage(raw, path)
