"""The layoff cleaning job, step by step.

In order, as the cleaning was designed (the order changes the result):

1. keep one row per group of rows equal on all nine columns;
2. turn ``''`` industries into NULL;
3. fill a NULL industry from another report of the same company;
4. merge the variant spellings of Crypto;
5. strip trailing periods from country names;
6. parse month/day/year date text into a DATE;
7. drop reports that carry neither measure.

Rows that become equal only through steps 2-6 all stay; a filled value may
come from a row that step 7 later drops.  Text compares ignoring case and
accents unless another collation is passed.

The distinct reports are written once.  Filling reads them again: for one value
per company, and for the rows lacking an industry, which alone are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tablewash.functions.text import CI_AI, equals_any, keyed, resolve_collation
from tablewash.operators.duplicates import drop_duplicate_rows, expand_runs
from tablewash.operators.missing import blank_to_null, fill_from_peers
from tablewash.operators.rows import all_null, drop_all_null_rows
from tablewash.operators.standardize import (
    parse_date, standardize_values, trim_spaces, trim_trailing,
)
from tablewash.sources.layoffs import MEASURES, REPORT_NAMES
from tablewash.sources.workspace import materialize

# The industry spellings merged into one, and the value they become.
CRYPTO_VARIANTS = ["Crypto Currency", "CryptoCurrency"]
CRYPTO = "Crypto"
# Trailing text removed from country names ("United States." -> "United States").
COUNTRY_SUFFIX = "."
# How the raw date text is written: month/day/four-digit year.
DATE_PATTERN = "M/d/yyyy"

STEP_NAMES = ["drop_duplicates", "blank_to_null", "fill_industry", "standardize_crypto",
              "trim_country", "parse_date", "drop_no_measure"]


def clean_layoffs(df: DataFrame, trim_company: bool = False, strict_dates: bool = False,
                  collation: str | None = CI_AI) -> DataFrame:
    """Turn raw layoff reports into the analysis-ready table.

    ``trim_company`` strips spaces around company names right after duplicate
    removal.  ``strict_dates`` makes unparseable date text an error instead of
    NULL.  Under the default collation, keys are computed the fast exact way
    when the raw values allow it (see ``resolve_collation``).
    """
    collation = resolve_collation(df, None, collation)
    distinct = materialize(drop_duplicate_rows(df, collation=collation), "distinct_reports")
    return clean_distinct(distinct, trim_company, strict_dates, collation)


def clean_distinct(distinct: DataFrame, trim_company: bool = False, strict_dates: bool = False,
                   collation: str | None = CI_AI) -> DataFrame:
    """The cleaning of reports of which no two are equal."""
    return drop_all_null_rows(correct_values(distinct, trim_company, strict_dates, collation), MEASURES)


def correct_values(distinct: DataFrame, trim_company: bool = False, strict_dates: bool = False,
                   collation: str | None = CI_AI) -> DataFrame:
    """The steps between duplicate removal and the last one: every row stays, and further columns pass unchanged."""
    out = trim_spaces(distinct, ["company"]) if trim_company else distinct
    out = blank_to_null(out, ["industry"])
    out = fill_from_peers(out, "industry", ["company"], collation)
    out = standardize_values(out, "industry", CRYPTO_VARIANTS, CRYPTO, collation)
    out = trim_trailing(out, "country", COUNTRY_SUFFIX)
    return out if isinstance(out.schema["date"].dataType, DateType) else parse_date(out, "date", DATE_PATTERN, strict=strict_dates)


def clean_until_stable(df: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """The cleaning repeated until it changes nothing, which takes one more duplicate removal.

    The other steps change nothing in a cleaned table, also with fewer rows: a
    DATE passes the date step unchanged, and a report that found no industry to
    fill in finds none among fewer reports.
    """
    collation = resolve_collation(df, None, collation)
    return drop_duplicate_rows(materialize(clean_layoffs(df, collation=collation), "cleaned_reports"), collation=collation)


def trace_cleaning(df: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """What the cleaning did with every raw report: its nine columns, ``outcome`` and the cleaned values.

    Of a group of equal reports one stands for all.  ``outcome`` is 'no_measure'
    for all of them if that one carries neither measure; otherwise it is 'kept'
    for that one and 'duplicate' for the others.  ``clean_industry``,
    ``clean_country`` and ``clean_date`` are its values after the cleaning.

    Exact copies travel as one row with a count, and are spread over tasks when
    they are counted out again, so a report with very many copies is no burden.
    """
    df = df.select(*REPORT_NAMES)
    collation = resolve_collation(df, None, collation)
    distinct = materialize(drop_duplicate_rows(df, collation=collation), "distinct_reports")
    cleaned = correct_values(distinct.withColumn("_kept", F.struct(*REPORT_NAMES)), collation=collation)
    cleaned = materialize(cleaned.select(
        "_kept", F.col("industry").alias("clean_industry"), F.col("country").alias("clean_country"),
        F.col("date").alias("clean_date"), all_null(cleaned, MEASURES).alias("_unusable")), "cleaned_values")
    cleaned, names = keyed(cleaned.select("*", "_kept.*"), REPORT_NAMES, collation, prefix="_of")
    copies, keys = keyed(df.groupBy(*REPORT_NAMES).agg(F.count("*").alias("_copies")), REPORT_NAMES, collation)
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(keys, names)]
    rows = copies.join(cleaned.drop(*REPORT_NAMES), same).withColumn("_first", F.lit(1).cast("long"))
    rows = expand_runs(rows, "_first", "_copies", 1, "_copy")
    kept = (F.col("_copy") == 1) & F.struct(*REPORT_NAMES).eqNullSafe(F.col("_kept"))
    outcome = F.when(F.col("_unusable"), "no_measure").when(kept, "kept").otherwise("duplicate")
    return rows.select(*REPORT_NAMES, outcome.alias("outcome"), "clean_industry", "clean_country", "clean_date")


def cleaning_step_counts(df: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """Rows left after each cleaning step and values each step altered.

    Runs the seven steps once, carrying each step's input value beside its
    output, and counts everything in a single aggregation.
    """
    df = df.select(*REPORT_NAMES)
    collation = resolve_collation(df, None, collation)
    d = materialize(drop_duplicate_rows(df, collation=collation), "distinct_reports")
    d = d.withColumn("_s2", F.col("industry"))
    d = blank_to_null(d, ["industry"]).withColumn("_s3", F.col("industry"))
    d = fill_from_peers(d, "industry", ["company"], collation).withColumn("_s4", F.col("industry"))
    d = standardize_values(d, "industry", CRYPTO_VARIANTS, CRYPTO, collation)
    d = d.withColumn("_s5", F.col("country"))
    d = trim_trailing(d, "country", COUNTRY_SUFFIX).withColumn("_s6", F.col("date"))
    d = parse_date(d, "date", DATE_PATTERN, strict=False)
    usable = ~(F.col("total_laid_off").isNull() & F.col("percentage_laid_off").isNull())
    totals = d.agg(
        F.count(F.lit(1)).alias("r1"),
        F.count_if(~F.col("_s2").eqNullSafe(F.col("_s3"))).alias("c2"),
        F.count_if(~F.col("_s3").eqNullSafe(F.col("_s4"))).alias("c3"),
        F.count_if(~F.col("_s4").eqNullSafe(F.col("industry"))).alias("c4"),
        F.count_if(~F.col("_s5").eqNullSafe(F.col("country"))).alias("c5"),
        F.count_if(F.col("_s6").isNotNull() & F.col("date").isNull()).alias("c6"),
        F.count_if(usable).alias("r7"),
    )
    steps = [(1, "r1", None), (2, "r1", "c2"), (3, "r1", "c3"), (4, "r1", "c4"),
             (5, "r1", "c5"), (6, "r1", "c6"), (7, "r7", None)]
    rows = [F.struct(F.lit(no).alias("step_no"), F.lit(STEP_NAMES[no - 1]).alias("step_name"),
                     F.col(r).alias("rows_out"),
                     (F.col(c) if c else F.lit(0)).cast("bigint").alias("values_changed"))
            for no, r, c in steps]
    return (totals.select(F.explode(F.array(*rows)).alias("s")).select("s.*")
            .withColumn("step_no", F.col("step_no").cast("int")))


def clean_layoffs_trimmed(df: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """The cleaning with company names trimmed of spaces right after duplicate removal."""
    return clean_layoffs(df, trim_company=True, collation=collation)


def crypto_variant(col, collation: str | None = CI_AI):
    return equals_any(col, CRYPTO_VARIANTS, collation)


def country_has_trailing_suffix(col):
    return F.endswith(col, F.lit(COUNTRY_SUFFIX))
