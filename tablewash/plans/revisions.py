"""How the layoff totals of each month changed while reports were delivered and withdrawn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.dates import parse_date_text
from tablewash.functions.text import CI_AI, key_columns, keyed
from tablewash.plans.batches import utc_day
from tablewash.plans.cleaning import DATE_PATTERN
from tablewash.sources.layoffs import REPORT_NAMES, RETRACTION_KEY, report_columns


def layoff_total_revisions(raw: DataFrame, batches: DataFrame, retractions: DataFrame,
                           collation: str | None = CI_AI) -> DataFrame:
    """Per month of layoffs and month of news: people added, withdrawn, and known by then.

    Equal reports count once, from their first arrival; those of the first load
    (``raw``) have the month NULL, which is before all others.  A report is
    withdrawn with its earliest retraction, but not before it arrived.  Only
    sums per pair of months meet in a window.
    """
    month = F.trunc(utc_day(F.col("received_at")), "month")
    first_load = report_columns(raw).select("*", F.lit(True).alias("_first"), F.lit(None).cast("date").alias("_month"))
    later = batches.select(*REPORT_NAMES, F.lit(False).alias("_first"), month.alias("_month"))
    rows, keys = keyed(first_load.unionByName(later), REPORT_NAMES, collation)
    reports = rows.groupBy(*keys).agg(
        F.min(F.struct(*REPORT_NAMES)).alias("_report"), F.max("_first").alias("_first"), F.min("_month").alias("_month"))
    reports = reports.select("_report.*", F.when(~F.col("_first"), F.col("_month")).alias("_added")).withColumn(
        "layoff_month", F.trunc(parse_date_text(F.col("date"), DATE_PATTERN), "month"))
    reports = reports.filter(F.col("total_laid_off").isNotNull() & F.col("layoff_month").isNotNull())

    names = [f"_r{i}" for i in range(len(RETRACTION_KEY))]
    gone = retractions.select(*[k.alias(n) for k, n in zip(key_columns(retractions, RETRACTION_KEY, collation), names)],
                              F.trunc(utc_day(F.col("retracted_at")), "month").alias("_gone"))
    gone = gone.dropna(subset=names).groupBy(*names).agg(F.min("_gone").alias("_gone"))
    reports = reports.select("*", *[k.alias(f"{n}_of") for k, n in zip(key_columns(reports, RETRACTION_KEY, collation), names)])
    reports = reports.join(gone, [reports[f"{n}_of"] == gone[n] for n in names], "left")

    number, none = F.col("total_laid_off").cast("bigint"), F.lit(0).cast("bigint")
    news = F.array(F.struct(F.col("_added").alias("as_of_month"), number.alias("added"), none.alias("withdrawn")),
                   F.when(F.col("_gone").isNotNull(), F.struct(
                       F.greatest("_gone", "_added").alias("as_of_month"), none.alias("added"), number.alias("withdrawn"))))
    months = (reports.select("layoff_month", F.explode(news).alias("_news")).filter(F.col("_news").isNotNull())
              .select("layoff_month", "_news.*").groupBy("layoff_month", "as_of_month")
              .agg(F.sum("added").alias("added"), F.sum("withdrawn").alias("withdrawn")))
    so_far = Window.partitionBy("layoff_month").orderBy(F.col("as_of_month").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("total_known", F.sum(F.col("added") - F.col("withdrawn")).over(so_far))
