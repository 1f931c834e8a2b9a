"""Export the cleaned table as one folder per year of the layoff date.

An export location holds versions: each run writes a new version folder,
partitioned by ``year`` (rows with a NULL date go to Spark's default partition
folder and read back with a NULL year), and then appends the version to a log
at the location.  Readers take the latest logged version, so a rerun replaces
the previous export for every reader without deleting or rewriting anything,
and a run that stops before logging leaves the previous export in force.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_FILE = 5_000_000


def export_by_year(cleaned: DataFrame, location: str, date_col: str = "date") -> str:
    """Write ``cleaned`` under ``location`` as a new version; return its folder."""
    spark = cleaned.sparkSession
    folder = f"{location}/v-{uuid.uuid4().hex}"
    # Every task writes its own file per year it holds: a large year is written by many
    # tasks in parallel, never gathered into one; files are capped in rows.
    out = cleaned.withColumn("year", F.year(F.col(date_col)))
    out.write.mode("errorifexists").option("maxRecordsPerFile", ROWS_PER_FILE) \
        .partitionBy("year").parquet(folder)
    spark.createDataFrame([(folder,)], "folder string") \
        .withColumn("written_at", F.current_timestamp()) \
        .coalesce(1).write.mode("append").parquet(f"{location}/_versions")
    return folder


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """The latest export under ``location``, with ``year`` recovered from the folders."""
    latest = spark.read.parquet(f"{location}/_versions") \
        .orderBy(F.col("written_at").desc(), F.col("folder").desc()).select("folder").first()
    if latest is None:
        raise ValueError(f"no export under {location}")
    return spark.read.parquet(latest[0]).withColumn("year", F.col("year").cast("int"))


def export_summary(exported: DataFrame) -> DataFrame:
    """Rows per year folder of an export."""
    return exported.groupBy("year").agg(F.count(F.lit(1)).alias("n_rows"))
