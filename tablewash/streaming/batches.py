"""Streaming jobs over delivered report batches and export files.

Each job reads its source with Structured Streaming and keeps its progress in
a checkpoint folder.  Every micro-batch (epoch) is written to a fresh folder
and then committed by appending its epoch number and folder to a small log; an
epoch that is replayed after a restart finds itself in the log and writes
nothing, so no row is counted twice and none is lost.  The sink is read back
with a small batch query over the committed folders.

* daily counts and the NULL profile use Spark's stateful streaming
  aggregation in update mode; each epoch writes the groups it changed, and the
  latest value per group is the answer;
* de-duplication keeps, per distinct report, the earliest arrival in state;
* export lines are parsed without state, epoch by epoch;
* cleaning merges each epoch into the distinct rows received so far and
  re-cleans them (see :mod:`tablewash.plans.batches`), so a row written
  earlier is corrected when a later row fills its industry.

Nothing is dropped for lateness: no watermark bounds these aggregations.
Their state holds one entry per group (a day and batch, or a distinct
report), so a cluster running them at scale should use the RocksDB state store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewash.plans.batches import merge_epoch, merged_table, utc_day
from tablewash.sources.csv_lines import classify_lines
from tablewash.sources.layoffs import REPORT_NAMES, report_columns


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream.  ``path`` is a landing folder or a glob of files.

    A micro-batch takes all files that have arrived, or at most ``files_per_trigger``.
    """
    stream = spark.readStream.schema(schema)
    if files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(path)


def _committed(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema("epoch long, path string").parquet(f"{folder}/commits")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], "epoch long, path string")
        raise


def _once_per_epoch(folder: str, write: Callable[[DataFrame, str], None]) -> Callable[[DataFrame, int], None]:
    """Wrap ``write(batch, path)`` so each epoch is written to a new path and committed once."""
    def run(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if _committed(spark, folder).filter(F.col("epoch") == epoch).limit(1).count():
            return
        path = f"{folder}/attempts/{epoch}-{uuid.uuid4().hex}"
        write(batch.withColumn("_epoch", F.lit(epoch).cast("long")), path)
        spark.createDataFrame([(epoch, path)], "epoch long, path string") \
            .coalesce(1).write.mode("append").parquet(f"{folder}/commits")
    return run


def _epoch_sink(folder: str) -> Callable[[DataFrame, int], None]:
    return _once_per_epoch(folder, lambda batch, path: batch.write.mode("errorifexists").parquet(path))


def _read_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Everything the committed epochs wrote (one folder per epoch)."""
    # One path per epoch: metadata that stays small however much data streams through.
    paths = [r[1] for r in _committed(spark, folder).groupBy("epoch").agg(F.min("path")).collect()]
    if not paths:
        raise ValueError(f"no committed epochs under {folder}")
    return spark.read.parquet(*paths)


def _run(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
         output_mode: str = "update") -> None:
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _latest(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest epoch."""
    rows = _read_epochs(spark, folder)
    w = Window.partitionBy(*keys).orderBy(F.col("_epoch").desc())
    return rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "_epoch")


def daily_counts(stream: DataFrame, work_dir: str) -> DataFrame:
    """Rows and distinct batches received per UTC day of arrival."""
    spark = stream.sparkSession
    per_batch = stream.groupBy(utc_day(F.col("received_at")).alias("day"), "batch_id") \
        .agg(F.count(F.lit(1)).alias("n_rows"))
    _run(per_batch, _epoch_sink(f"{work_dir}/sink"), f"{work_dir}/checkpoint")
    latest = _latest(spark, f"{work_dir}/sink", ["day", "batch_id"])
    return latest.groupBy("day").agg(F.sum("n_rows").cast("bigint").alias("n_rows"),
                                     F.count(F.lit(1)).alias("n_batches"))


def profile_nulls(stream: DataFrame, work_dir: str, cols: list[str] = REPORT_NAMES) -> DataFrame:
    """A running profile of NULL and blank values per report column."""
    spark = stream.sparkSession
    strings = {f.name for f in stream.schema.fields if f.dataType.simpleString() == "string"}
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null{i}"))
        blank = F.count_if(F.col(c) == F.lit("")) if c in strings else F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"_blank{i}"))
    totals = stream.groupBy(F.lit(0).alias("_all")).agg(*aggs)
    _run(totals, _epoch_sink(f"{work_dir}/sink"), f"{work_dir}/checkpoint")
    latest = _latest(spark, f"{work_dir}/sink", ["_all"])
    return latest.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_n").alias("n_rows"),
                 F.col(f"_null{i}").alias("n_null"), F.col(f"_blank{i}").cast("bigint").alias("n_blank"))
        for i, c in enumerate(cols)])).alias("r")).select("r.*")


def dedupe_reports(stream: DataFrame, work_dir: str) -> DataFrame:
    """One row per distinct report (exact equality), with its first arrival.

    ``first_received_at`` is the earliest ``received_at`` and ``first_batch_id``
    the smallest batch id among the rows with that time.
    """
    spark = stream.sparkSession
    first = stream.groupBy(*REPORT_NAMES).agg(
        F.min(F.struct("received_at", "batch_id")).alias("_first"))
    _run(first, _epoch_sink(f"{work_dir}/sink"), f"{work_dir}/checkpoint")
    rows = _read_epochs(spark, f"{work_dir}/sink")
    return (rows.groupBy(*REPORT_NAMES).agg(F.min("_first").alias("_first"))
            .select(*REPORT_NAMES, F.col("_first.received_at").alias("first_received_at"),
                    F.col("_first.batch_id").alias("first_batch_id")))


def load_csv(stream: DataFrame, work_dir: str) -> DataFrame:
    """Export lines parsed as they land; bad lines go to a quarantine folder."""
    spark = stream.sparkSession

    def write(batch: DataFrame, path: str) -> None:
        classify_lines(batch).write.mode("errorifexists").partitionBy("status").parquet(path)

    _run(stream, _once_per_epoch(f"{work_dir}/classified", write), f"{work_dir}/checkpoint",
         output_mode="append")
    parsed = _read_epochs(spark, f"{work_dir}/classified")
    return parsed.filter(F.col("status") == "good").select("source_file", "source_line", *REPORT_NAMES)


def quarantined_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    """The bad lines a :func:`load_csv` run set aside, with their reasons."""
    parsed = _read_epochs(spark, f"{work_dir}/classified")
    return parsed.filter(F.col("status") == "bad").select("source_file", "source_line", "line", "reason")


def clean_batches(stream: DataFrame, work_dir: str) -> DataFrame:
    """Keep a cleaned table of everything received current as batches stream in."""
    spark = stream.sparkSession
    state = f"{work_dir}/state"

    def merge(batch: DataFrame, epoch: int) -> None:
        merge_epoch(report_columns(batch), state, epoch)

    _run(stream, merge, f"{work_dir}/checkpoint", output_mode="append")
    return merged_table(spark, state)
