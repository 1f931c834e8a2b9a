"""Jobs that repair one aspect of the raw reports: values, columns or rows.

Each runs a single cleaning operator over the whole raw table, so it can be
inspected or reused on its own.  The SQL constants state the results in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.text import CI_AI, resolve_collation, starts_with, strip_trailing
from tablewash.operators import columns as cols
from tablewash.operators import missing, rows, standardize
from tablewash.sources.layoffs import (
    MEASURES, RETRACTION_KEY, read_country_aliases, read_industry_aliases, read_layoffs,
    read_retractions,
)

CRYPTO_VARIANTS = ["Crypto Currency", "CryptoCurrency"]
CRYPTO = "Crypto"
CRYPTO_PREFIX = "crypto"
# The country prefix whose trailing periods the targeted update removes.
US_PREFIX = "United States"


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty industry strings become NULL."""
    return missing.blank_to_null(read_layoffs(spark, data_dir), ["industry"])


BLANK_INDUSTRY_TO_NULL_SQL = "SELECT * REPLACE (nullif(industry, '') AS industry) FROM layoffs"


def fill_from_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing industries filled from another report of the same company."""
    raw = read_layoffs(spark, data_dir)
    coll = resolve_collation(raw, ["company"])
    return missing.fill_from_peers(missing.blank_to_null(raw, ["industry"]), "industry", ["company"], coll)


def _fill_sql(source: str) -> str:
    return f"""
WITH b AS ({source}),
donor AS (
  SELECT lower(strip_accents(company)) AS ck, min(industry) AS v FROM b
  WHERE company IS NOT NULL AND industry IS NOT NULL GROUP BY 1)
SELECT b.* REPLACE (coalesce(b.industry, donor.v) AS industry)
FROM b LEFT JOIN donor ON lower(strip_accents(b.company)) = donor.ck
"""


INDUSTRY_FILLED_FROM_PEERS_SQL = _fill_sql(BLANK_INDUSTRY_TO_NULL_SQL)


def fill_candidate_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report lacking an industry beside each distinct (donor spelling, industry) it could take."""
    raw = read_layoffs(spark, data_dir)
    coll = resolve_collation(raw, ["company"])
    return missing.fill_candidates(raw, "industry", ["company"], coll)


FILL_CANDIDATE_INDUSTRIES_SQL = """
WITH d AS (
  SELECT company AS donor_company, industry AS donor_industry, count(*)::BIGINT AS n_donor_rows
  FROM layoffs WHERE company IS NOT NULL AND industry IS NOT NULL GROUP BY 1, 2)
SELECT l.*, d.donor_company, d.donor_industry, d.n_donor_rows
FROM layoffs l JOIN d ON lower(strip_accents(l.company)) = lower(strip_accents(d.donor_company))
WHERE l.company IS NOT NULL AND (l.industry IS NULL OR l.industry = '')
"""


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing periods stripped from countries that start with 'United States'."""
    df = read_layoffs(spark, data_dir)
    c = F.col("country")
    return rows.update_where(df, "country", strip_trailing(c, "."), starts_with(c, US_PREFIX))


US_COUNTRY_TRIMMED_SQL = r"""
SELECT * REPLACE (CASE WHEN starts_with(lower(strip_accents(country)), 'united states')
                       THEN regexp_replace(country, '\.+$', '') ELSE country END AS country)
FROM layoffs
"""


def standardize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listed Crypto spellings mapped to 'Crypto'."""
    return standardize.standardize_values(read_layoffs(spark, data_dir), "industry", CRYPTO_VARIANTS, CRYPTO)


CRYPTO_STANDARDIZED_SQL = """
SELECT * REPLACE (CASE WHEN lower(strip_accents(industry)) IN ('crypto currency', 'cryptocurrency')
                       THEN 'Crypto' ELSE industry END AS industry)
FROM layoffs
"""


def standardize_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every industry starting with 'crypto' mapped to 'crypto'."""
    return standardize.standardize_by_prefix(read_layoffs(spark, data_dir), "industry", CRYPTO_PREFIX,
                                             CRYPTO_PREFIX)


CRYPTO_PREFIX_STANDARDIZED_SQL = """
SELECT * REPLACE (CASE WHEN starts_with(lower(strip_accents(industry)), 'crypto')
                       THEN 'crypto' ELSE industry END AS industry)
FROM layoffs
"""


def standardize_industry_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industries mapped to canonical names through the alias table."""
    return standardize.standardize_with_aliases(
        read_layoffs(spark, data_dir), "industry", read_industry_aliases(spark, data_dir),
        "alias", "industry")


INDUSTRY_ALIASES_APPLIED_SQL = """
WITH a AS (SELECT lower(strip_accents(alias)) AS k, min(industry) AS v FROM industry_aliases GROUP BY 1)
SELECT l.* REPLACE (coalesce(a.v, l.industry) AS industry)
FROM layoffs l LEFT JOIN a ON lower(strip_accents(l.industry)) = a.k
"""


def standardize_country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries stripped of trailing periods, then mapped through the alias table."""
    return standardize.standardize_with_aliases(
        read_layoffs(spark, data_dir), "country", read_country_aliases(spark, data_dir),
        "alias", "country", strip_suffix=".")


COUNTRY_ALIASES_APPLIED_SQL = r"""
WITH a AS (
  SELECT lower(strip_accents(regexp_replace(alias, '\.+$', ''))) AS k, min(country) AS v
  FROM country_aliases GROUP BY 1),
l AS (SELECT * REPLACE (regexp_replace(country, '\.+$', '') AS country) FROM layoffs)
SELECT l.* REPLACE (coalesce(a.v, l.country) AS country)
FROM l LEFT JOIN a ON lower(strip_accents(l.country)) = a.k
"""


def drop_all_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports without either measure deleted."""
    return rows.drop_all_null_rows(read_layoffs(spark, data_dir), MEASURES)


USABLE_REPORTS_SQL = """
SELECT * FROM layoffs WHERE NOT (total_laid_off IS NULL AND percentage_laid_off IS NULL)
"""


def trim_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trailing period stripped from country."""
    return standardize.trim_trailing(read_layoffs(spark, data_dir), "country", ".")


COUNTRY_WITHOUT_TRAILING_PERIODS_SQL = r"""
SELECT * REPLACE (regexp_replace(country, '\.+$', '') AS country) FROM layoffs
"""


def trim_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names without leading and trailing spaces."""
    return standardize.trim_spaces(read_layoffs(spark, data_dir), ["company"])


COMPANY_TRIMMED_SQL = "SELECT * REPLACE (trim(company, ' ') AS company) FROM layoffs"


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month/day/four-digit-year dates as DATE; other text NULL (lenient)."""
    return standardize.parse_date(read_layoffs(spark, data_dir), "date", "M/d/yyyy", strict=False)


MDY_DATE_SQL = ("CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
                "THEN try_strptime(date, '%m/%d/%Y')::DATE END")

DATES_PARSED_SQL = f"SELECT * REPLACE (({MDY_DATE_SQL}) AS date) FROM layoffs"


def parse_date_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the dates that parse rewritten as ISO text; everything else as it was."""
    return standardize.parse_date_guarded(read_layoffs(spark, data_dir), "date")


DATES_REWRITTEN_AS_ISO_SQL = f"""
SELECT * REPLACE (coalesce(strftime(({MDY_DATE_SQL}), '%Y-%m-%d'), date) AS date) FROM layoffs
"""


def add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table with an all-NULL int helper column row_num at the end."""
    return cols.add_column(read_layoffs(spark, data_dir), "row_num", "int")


WITH_ROW_NUM_SQL = "SELECT *, NULL::INTEGER AS row_num FROM layoffs"


def change_column_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date column converted from ISO text to DATE in place (lenient)."""
    return cols.change_column_type(read_layoffs(spark, data_dir), "date", "date", strict=False)


ISO_DATES_TYPED_SQL = """
SELECT * REPLACE (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date)
FROM layoffs
"""


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table without stage and funds_raised_millions."""
    return cols.drop_columns(read_layoffs(spark, data_dir), "stage", "funds_raised_millions")


WITHOUT_STAGE_AND_FUNDS_SQL = "SELECT * EXCLUDE (stage, funds_raised_millions) FROM layoffs"


def delete_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports left after deleting those a retraction names."""
    raw, retractions = read_layoffs(spark, data_dir), read_retractions(spark, data_dir)
    coll = resolve_collation(raw, RETRACTION_KEY)
    if coll != resolve_collation(retractions, RETRACTION_KEY):
        coll = CI_AI
    return rows.delete_matching(raw, retractions, RETRACTION_KEY, collation=coll)


NOT_RETRACTED_SQL = """
SELECT l.* FROM layoffs l
WHERE NOT EXISTS (
  SELECT 1 FROM layoff_retractions r
  WHERE lower(strip_accents(r.company)) = lower(strip_accents(l.company))
    AND lower(strip_accents(r.location)) = lower(strip_accents(l.location))
    AND lower(strip_accents(r.date)) = lower(strip_accents(l.date))
    AND r.total_laid_off = l.total_laid_off)
"""
