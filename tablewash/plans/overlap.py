"""Small summaries of each delivery day that tell how many different reports came in any span of months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.plans.batches import utc_day
from tablewash.sources.layoffs import REPORT_NAMES

#: A sketch has two to this power of registers of a byte; estimates are about 0.7% off, and hardly ever 3%.
SKETCH_BITS = 14


def _report_hash() -> Column:
    return F.xxhash64(*REPORT_NAMES, *[F.col(c).isNull() for c in REPORT_NAMES])


def summarise_days(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Per UTC day of delivery: sketches of its reports and of those that ``raw`` also has."""
    known = raw.select(_report_hash().alias("report")).distinct().withColumn("known", F.lit(True))
    delivered = batches.select(utc_day(F.col("received_at")).alias("day"), _report_hash().alias("report")).distinct()
    return delivered.join(known, "report", "left").groupBy("day").agg(
        F.hll_sketch_agg("report", SKETCH_BITS).alias("reports"),
        F.hll_sketch_agg(F.when(F.col("known"), F.col("report")), SKETCH_BITS).alias("resent"))


def delivery_overlap(days: DataFrame) -> DataFrame:
    """Estimated reports and re-sent reports for every span of months, from the summaries of ``summarise_days`` alone."""
    months = days.groupBy(F.trunc("day", "month").alias("last_month")).agg(
        *[F.hll_union_agg(c).alias(c) for c in ("reports", "resent")])
    up_to = Window.orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = months.withColumn("first_month", F.collect_list("last_month").over(up_to)).withColumn("first_month", F.explode("first_month"))
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.select("first_month", "last_month", *[
        F.hll_sketch_estimate(F.hll_union_agg(c).over(so_far)).cast("double").alias(f"approx_{c}") for c in ("reports", "resent")])
