"""Loading the source's export files into typed report tables.

One pass classifies every line (good, bad or skipped) and writes the result
partitioned by status; the typed report table and the quarantine of bad lines
are then read from their partitions, so no line is parsed twice and every line
is counted exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.sources.csv_lines import classify_lines
from tablewash.sources.layoffs import REPORT_NAMES
from tablewash.sources.tables import write_table


@dataclass
class LoadedExports:
    reports: DataFrame      # source_file, source_line and the nine typed report columns
    quarantine: DataFrame   # source_file, source_line, line, reason
    line_counts: DataFrame  # status, n_lines


def load_exports(lines: DataFrame, out_dir: str) -> LoadedExports:
    """Parse export lines into ``out_dir``: classified lines, reports, quarantine, counts."""
    spark = lines.sparkSession
    classified = f"{out_dir}/classified"
    classify_lines(lines).write.mode("errorifexists").partitionBy("status").parquet(classified)
    back = spark.read.parquet(classified)
    reports = write_table(back.filter(F.col("status") == "good")
                          .select("source_file", "source_line", *REPORT_NAMES), f"{out_dir}/reports")
    quarantine = write_table(back.filter(F.col("status") == "bad")
                             .select("source_file", "source_line", "line", "reason"), f"{out_dir}/quarantine")
    counts = write_table(back.groupBy("status").agg(F.count(F.lit(1)).alias("n_lines")),
                         f"{out_dir}/line_counts")
    return LoadedExports(reports, quarantine, counts)
