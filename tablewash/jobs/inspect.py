"""Jobs that read the raw report table and select, sort or describe its rows.

Each job takes the folder holding the tables and returns a DataFrame.  The SQL
constants beside them state the same results in DuckDB over views named after
the tables; ``lower(strip_accents(x))`` stands in for comparing text ignoring
case and accents, which is exact for the Latin accents the reports carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.text import resolve_collation, strip_trailing
from tablewash.operators import columns as cols
from tablewash.operators import rows
from tablewash.operators.duplicates import drop_duplicate_rows
from tablewash.plans import consistency, reports
from tablewash.sources.layoffs import PARTIAL_KEY, RAW_SCHEMA, read_layoffs, table_path
from tablewash.sources.tables import scan_table as scan

# The company looked up by the spot check, the fill threshold and the lists used below.
SPOT_CHECK_COMPANY = "Quenvale Pay"
LARGE_LAYOFF = 1000
CRYPTO_VARIANTS = ["Crypto Currency", "CryptoCurrency"]
CRYPTO_PREFIX = "crypto"
LEADING_SPACE_PATTERN = " _%"
SPELLING_COLUMNS = ["company", "industry", "country"]


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row and column of the raw table, with its declared schema."""
    return scan(spark, table_path(data_dir, "layoffs"), RAW_SCHEMA)


ALL_REPORTS_SQL = "SELECT * FROM layoffs"


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partial duplicate key columns of every report."""
    return cols.project(read_layoffs(spark, data_dir), *PARTIAL_KEY)


PARTIAL_KEY_COLUMNS_SQL = "SELECT company, industry, total_laid_off, date FROM layoffs"


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report of one company, matched ignoring case and accents."""
    return rows.filter_equals(read_layoffs(spark, data_dir), "company", SPOT_CHECK_COMPANY)


ONE_COMPANY_SQL = f"""
SELECT * FROM layoffs
WHERE lower(strip_accents(company)) = lower(strip_accents('{SPOT_CHECK_COMPANY}'))
"""


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with at least a threshold of people laid off."""
    return rows.filter_compare(read_layoffs(spark, data_dir), "total_laid_off", ">=", LARGE_LAYOFF)


LARGE_LAYOFFS_SQL = f"SELECT * FROM layoffs WHERE total_laid_off >= {LARGE_LAYOFF}"


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose industry is one of the listed Crypto spellings."""
    return rows.filter_in(read_layoffs(spark, data_dir), "industry", CRYPTO_VARIANTS)


CRYPTO_VARIANT_ROWS_SQL = """
SELECT * FROM layoffs
WHERE lower(strip_accents(industry)) IN ('crypto currency', 'cryptocurrency')
"""


def filter_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose industry starts with 'crypto', ignoring case and accents."""
    return rows.filter_prefix(read_layoffs(spark, data_dir), "industry", CRYPTO_PREFIX)


CRYPTO_PREFIX_ROWS_SQL = """
SELECT * FROM layoffs WHERE starts_with(lower(strip_accents(industry)), 'crypto')
"""


def filter_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names that start with a space followed by at least one character."""
    return rows.filter_like(read_layoffs(spark, data_dir), "company", LEADING_SPACE_PATTERN)


LEADING_SPACE_COMPANIES_SQL = "SELECT * FROM layoffs WHERE company ILIKE ' _%'"


def filter_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with no number laid off."""
    return rows.filter_null(read_layoffs(spark, data_dir), "total_laid_off")


NO_COUNT_ROWS_SQL = "SELECT * FROM layoffs WHERE total_laid_off IS NULL"


def filter_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose industry is NULL or empty."""
    return rows.filter_missing(read_layoffs(spark, data_dir), "industry")


MISSING_INDUSTRY_SQL = "SELECT * FROM layoffs WHERE industry IS NULL OR industry = ''"


def filter_all_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports in which both measures are NULL."""
    return rows.filter_all_null(read_layoffs(spark, data_dir), ["total_laid_off", "percentage_laid_off"])


NO_MEASURE_ROWS_SQL = """
SELECT * FROM layoffs WHERE total_laid_off IS NULL AND percentage_laid_off IS NULL
"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reports sorted by industry, missing values first."""
    return rows.sort_rows(read_layoffs(spark, data_dir), "industry")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct industries in order, NULL included."""
    return reports.distinct_values(read_layoffs(spark, data_dir), "industry")


DISTINCT_INDUSTRIES_SQL = """
SELECT min(industry) AS industry FROM layoffs
GROUP BY lower(strip_accents(industry))
"""


def preview_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct country beside its value with trailing periods stripped."""
    df = read_layoffs(spark, data_dir)
    return reports.preview_change(df, "country", strip_trailing(F.col("country"), "."))


COUNTRY_PREVIEW_SQL = r"""
WITH p AS (SELECT DISTINCT country AS before, regexp_replace(country, '\.+$', '') AS after FROM layoffs)
SELECT before, after FROM (
  SELECT *, row_number() OVER (
    PARTITION BY lower(strip_accents(before)), lower(strip_accents(after))
    ORDER BY before NULLS FIRST, after NULLS FIRST) AS rn FROM p) WHERE rn = 1
"""


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and blank counts per column of the raw table."""
    return reports.profile_nulls(read_layoffs(spark, data_dir))


def profile_sql(table: str) -> str:
    parts = []
    for c, blank in [("company", True), ("location", True), ("industry", True), ("total_laid_off", False),
                     ("percentage_laid_off", True), ("date", True), ("stage", True), ("country", True),
                     ("funds_raised_millions", False)]:
        b = f"count(*) FILTER (WHERE {c} = '')" if blank else "0"
        parts.append(f"SELECT '{c}' AS column_name, count(*)::BIGINT AS n_rows, "
                     f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null, ({b})::BIGINT AS n_blank "
                     f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = profile_sql("layoffs")


def quarantine_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose date text is not a month/day/four-digit-year day."""
    return reports.quarantine_bad_dates(read_layoffs(spark, data_dir))


MDY_DATE_SQL = ("CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
                "THEN try_strptime(date, '%m/%d/%Y')::DATE END")

BAD_DATE_ROWS_SQL = f"SELECT * FROM layoffs WHERE date IS NOT NULL AND ({MDY_DATE_SQL}) IS NULL"


def date_format_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per way of writing the date."""
    return reports.date_format_survey(read_layoffs(spark, data_dir))


DATE_LAYOUT_COUNTS_SQL = f"""
SELECT format_name, count(*)::BIGINT AS n_rows FROM (
  SELECT CASE
    WHEN date IS NULL THEN 'null'
    WHEN ({MDY_DATE_SQL}) IS NOT NULL THEN 'm/d/yyyy'
    WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         AND try_strptime(date, '%Y-%m-%d') IS NOT NULL THEN 'yyyy-mm-dd'
    WHEN regexp_full_match(date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}')
         AND try_strptime(regexp_replace(date, '([0-9]{{2}})$', '20\\1'), '%m/%d/%Y') IS NOT NULL
      THEN 'm/d/yy'
    ELSE 'other' END AS format_name
  FROM layoffs) GROUP BY 1
"""


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of company, industry and country written in several ways."""
    return reports.spelling_variants(read_layoffs(spark, data_dir), SPELLING_COLUMNS)


SPELLING_VARIANTS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, min(trim(v, ' ')) AS spelling, count(DISTINCT v)::BIGINT AS n_spellings,
       count(*)::BIGINT AS n_rows
FROM (SELECT {c} AS v FROM layoffs WHERE {c} IS NOT NULL)
GROUP BY lower(strip_accents(trim(v, ' '))) HAVING count(DISTINCT v) >= 2""" for c in SPELLING_COLUMNS)


def conflicting_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose reports name more than one industry."""
    return reports.conflicting_industries(read_layoffs(spark, data_dir))


CONFLICTING_INDUSTRIES_SQL = """
WITH u AS (
  SELECT company, industry FROM layoffs
  WHERE company IS NOT NULL AND industry IS NOT NULL AND trim(industry, ' ') <> ''),
pairs AS (
  SELECT lower(strip_accents(company)) AS ck, min(company) AS company, min(industry) AS industry
  FROM u GROUP BY ck, lower(strip_accents(industry)))
SELECT min(company) AS company, count(*)::BIGINT AS n_industries, list_sort(list(industry)) AS industries
FROM pairs GROUP BY ck HAVING count(*) >= 2
"""


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that nearly determine others, up to three together, over the distinct reports."""
    raw = read_layoffs(spark, data_dir)
    coll = resolve_collation(raw)
    return consistency.column_dependencies(drop_duplicate_rows(raw, collation=coll), collation=coll)


def validate_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table's columns and types against the declared report schema."""
    return reports.validate_schema(spark.read.parquet(table_path(data_dir, "layoffs")))


_DECLARED = ", ".join(f"('{f.name}', '{f.dataType.simpleString()}')" for f in RAW_SCHEMA.fields)

RAW_SCHEMA_CHECK_SQL = f"""
WITH declared(column_name, expected_type) AS (VALUES {_DECLARED}),
actual AS (
  SELECT column_name, CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                      WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date'
                      ELSE lower(column_type) END AS actual_type
  FROM (DESCRIBE layoffs))
SELECT coalesce(d.column_name, a.column_name) AS column_name, d.expected_type, a.actual_type,
       CASE WHEN a.column_name IS NULL THEN 'missing' WHEN d.column_name IS NULL THEN 'unexpected'
            WHEN d.expected_type = a.actual_type THEN 'ok' ELSE 'type_mismatch' END AS status
FROM declared d FULL OUTER JOIN actual a ON lower(d.column_name) = lower(a.column_name)
"""
