"""First questions asked of the cleaned table.

Company and country names group under the collation (ignoring case and
accents), each group shown by its code-point-smallest spelling.  All of it is
aggregation with partial (map-side) combining; the rankings use a filter on
``dense_rank`` that Spark turns into a per-partition group limit before the
shuffle, so a year with many companies does not pile them into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.text import CI_AI, text_key


def laid_off_by_company(cleaned: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """Per company: reports, people laid off, first and last report date."""
    return (cleaned.groupBy(text_key(F.col("company"), collation).alias("_c"))
            .agg(F.min("company").alias("company"),
                 F.count(F.lit(1)).alias("n_reports"),
                 F.sum("total_laid_off").cast("bigint").alias("total_laid_off"),
                 F.min("date").alias("first_date"),
                 F.max("date").alias("last_date"))
            .drop("_c"))


def laid_off_by_country_year(cleaned: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """Per country and calendar year of the layoff: reports and people laid off."""
    return (cleaned.groupBy(text_key(F.col("country"), collation).alias("_c"),
                            F.year("date").alias("year"))
            .agg(F.min("country").alias("country"),
                 F.count(F.lit(1)).alias("n_reports"),
                 F.sum("total_laid_off").cast("bigint").alias("total_laid_off"))
            .select("country", "year", "n_reports", "total_laid_off"))


def monthly_rolling_total(cleaned: DataFrame) -> DataFrame:
    """People laid off per month, with the running total since the first month.

    The running total is a window over the monthly table, which has one row per
    calendar month however large the input is.
    """
    months = (cleaned.filter(F.col("date").isNotNull())
              .groupBy(F.trunc("date", "month").alias("month"))
              .agg(F.coalesce(F.sum("total_laid_off"), F.lit(0)).cast("bigint").alias("month_total")))
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("running_total", F.sum("month_total").over(w))


def top_companies_per_year(cleaned: DataFrame, top: int = 5, collation: str | None = CI_AI) -> DataFrame:
    """Within each year, companies ranked by people laid off (ties share a rank)."""
    usable = cleaned.filter(F.col("date").isNotNull() & F.col("company").isNotNull()
                            & F.col("total_laid_off").isNotNull())
    totals = (usable.groupBy(F.year("date").alias("year"),
                             text_key(F.col("company"), collation).alias("_c"))
              .agg(F.min("company").alias("company"),
                   F.sum("total_laid_off").cast("bigint").alias("total_laid_off")))
    w = Window.partitionBy("year").orderBy(F.col("total_laid_off").desc())
    return (totals.withColumn("ranking", F.dense_rank().over(w))
            .filter(F.col("ranking") <= top)
            .select("year", "company", "total_laid_off", F.col("ranking").cast("int").alias("ranking")))


def laid_off_by_group(cleaned: DataFrame, col: str, collation: str | None = CI_AI) -> DataFrame:
    """Per value of a text column (collated; NULL one group): reports and people laid off."""
    return (cleaned.groupBy(text_key(F.col(col), collation).alias("_g"))
            .agg(F.min(col).alias(col),
                 F.count(F.lit(1)).alias("n_reports"),
                 F.sum("total_laid_off").cast("bigint").alias("total_laid_off"))
            .drop("_g"))


def company_layoff_rounds(cleaned: DataFrame, gap_days: int = 30, collation: str | None = CI_AI) -> DataFrame:
    """Each company's rounds of layoffs; a report more than ``gap_days`` after the one before starts a new round.

    Reports are first added up per company and day, so that a company's window
    holds at most one row per day, however many reports it has.
    """
    days = (cleaned.filter(F.col("company").isNotNull() & F.col("date").isNotNull())
            .groupBy(text_key(F.col("company"), collation).alias("_c"), "date")
            .agg(F.min("company").alias("company"), F.count(F.lit(1)).alias("n"), F.sum("total_laid_off").alias("total")))
    company = Window.partitionBy("_c")
    by_date = company.orderBy("date")
    days = (days.withColumn("company", F.min("company").over(company))
            .withColumn("gap", F.datediff("date", F.lag("date").over(by_date)))
            .withColumn("round_no", F.sum(F.when(F.col("gap") <= gap_days, 0).otherwise(1)).over(by_date).cast("int")))
    return days.groupBy("_c", "company", "round_no").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.sum("n").alias("n_reports"),
        F.sum("total").cast("bigint").alias("total_laid_off"), F.min_by("gap", "date").alias("days_since_previous")).drop("_c")


def repeat_layoff_chance(rounds: DataFrame) -> DataFrame:
    """How long companies stay without another round after their first, second or later one (Kaplan-Meier).

    ``rounds`` comes from :func:`company_layoff_rounds`.  A wait that no round
    has ended yet counts as waiting until the last date known.  Waits are
    counted per round number and length before anything is put in order.
    """
    until = F.lit(rounds.agg(F.max("last_date")).first()[0]).cast("date")
    ended = rounds.filter(F.col("round_no") > 1).select(
        (F.col("round_no") - 1).alias("round_no"), F.col("days_since_previous").alias("days"), F.lit(1).alias("ended"))
    latest = rounds.groupBy("company").agg(F.max_by(F.struct("round_no", "last_date"), "round_no").alias("r")).select("r.*")
    still_open = latest.select("round_no", F.datediff(until, "last_date").alias("days"), F.lit(0).alias("ended"))
    waits = ended.unionByName(still_open).groupBy("round_no", "days").agg(F.count("*").alias("n"), F.sum("ended").alias("n_next"))
    by_days = Window.partitionBy("round_no").orderBy("days")
    waits = waits.withColumn("n_waiting", F.sum("n").over(
        Window.partitionBy("round_no").orderBy(F.col("days").desc()))).filter(F.col("n_next") > 0)
    return waits.select("round_no", "days", "n_waiting", "n_next",
                        F.product(1 - F.col("n_next") / F.col("n_waiting")).over(by_days).alias("share_waiting"))
