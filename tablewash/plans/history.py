"""Past and present states of the report data: validity of reports, changes of the cleaned table, the full refresh."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.text import CI_AI, key_columns, keyed
from tablewash.operators.duplicates import drop_duplicate_rows
from tablewash.operators.rows import delete_matching
from tablewash.operators.standardize import standardize_with_aliases
from tablewash.plans.cleaning import COUNTRY_SUFFIX, clean_layoffs
from tablewash.sources.layoffs import REPORT_NAMES, RETRACTION_KEY, report_columns
from tablewash.sources.workspace import materialize


def report_history(raw: DataFrame, batches: DataFrame, retractions: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """From when until when each distinct report counted: its columns, ``known_from`` and ``known_until``.

    ``known_from`` is NULL for reports of the first load (``raw``), else the
    first delivery; ``known_until`` is the earliest retraction of the report, but
    not before it was known, and NULL if nothing withdraws it.  A later delivery
    doesn't bring a withdrawn report back.
    """
    first_load = report_columns(raw).select("*", F.lit(True).alias("_first"), F.lit(None).cast("timestamp").alias("_seen"))
    later = batches.select(*REPORT_NAMES, F.lit(False).alias("_first"), F.col("received_at").alias("_seen"))
    rows, keys = keyed(first_load.unionByName(later), REPORT_NAMES, collation)
    reports = materialize(rows.groupBy(*keys).agg(
        F.min(F.struct(*REPORT_NAMES)).alias("_report"), F.max("_first").alias("_first"), F.min("_seen").alias("_seen"),
    ).select("_report.*", F.when(~F.col("_first"), F.col("_seen")).alias("known_from")), "known_reports")

    gone, names = keyed(retractions.dropna(subset=RETRACTION_KEY), RETRACTION_KEY, collation, prefix="_gone")
    gone = materialize(gone.groupBy(*names).agg(F.min("retracted_at").alias("_withdrawn")), "withdrawals")
    same = [k == F.col(n) for k, n in zip(key_columns(reports, RETRACTION_KEY, collation), names)]
    until = F.when(F.col("_withdrawn").isNotNull(), F.greatest("_withdrawn", "known_from"))
    return reports.join(gone, same, "left").select(*REPORT_NAMES, "known_from", until.alias("known_until"))


def counted_at(moment: Column | datetime) -> Column:
    """Whether a row of the report history counts at a moment."""
    moment = moment if isinstance(moment, Column) else F.lit(moment)
    return ((F.col("known_from").isNull() | (F.col("known_from") <= moment))
            & (F.col("known_until").isNull() | (F.col("known_until") > moment)))


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row that two versions of a table hold in different numbers, with ``change`` and ``n_rows``.

    Rows compare exactly, NULL equal to NULL.  Copies are counted before they
    are shuffled, so one row with very many copies costs no more than any other.
    """
    names = list(old.columns)
    counts = (old.withColumn("_n", F.lit(-1)).unionByName(new.withColumn("_n", F.lit(1)))
              .groupBy(*names).agg(F.sum("_n").alias("_n")).filter("_n != 0"))
    return counts.select(*names, F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change"), F.abs("_n").alias("n_rows"))


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The new version of a table, from its old one and the changes between them."""
    names = list(old.columns)
    number = F.when(F.col("change") == "added", F.col("n_rows")).otherwise(-F.col("n_rows"))
    counts = (old.groupBy(*names).agg(F.count("*").alias("_n")).unionByName(changes.select(*names, number.alias("_n")))
              .groupBy(*names).agg(F.sum("_n").alias("_n")).filter("_n > 0"))
    pieces = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / 65536)))
    pieces = counts.withColumn("_piece", pieces).withColumn("_n", F.least(F.lit(65536), F.col("_n") - F.col("_piece") * 65536))
    return pieces.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int")))).select(*names)


def analysis_table(reports: DataFrame, retractions: DataFrame, industry_aliases: DataFrame, country_aliases: DataFrame,
                   collation: str | None = CI_AI) -> DataFrame:
    """The cleaned table of all reports received and not withdrawn, with one spelling per industry and country.

    No two rows are equal, and neither the order in which reports arrived nor a
    repeated delivery changes the result.
    """
    kept = materialize(delete_matching(reports, retractions, RETRACTION_KEY, collation=collation), "kept_reports")
    out = clean_layoffs(kept, collation=collation)
    out = standardize_with_aliases(out, "industry", industry_aliases, "alias", "industry", collation)
    out = standardize_with_aliases(out, "country", country_aliases, "alias", "country", collation, strip_suffix=COUNTRY_SUFFIX)
    return drop_duplicate_rows(materialize(out, "standardized_reports"), collation=collation)
