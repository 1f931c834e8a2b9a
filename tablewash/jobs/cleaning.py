"""The cleaning job and the jobs built on its result.

``clean_layoffs`` checks the raw schema, writes a staging copy, cleans the
copy and writes the cleaned table, all under a fresh run folder of the shared
checkpoint location.  Jobs that report on the cleaned table derive it with
the same plan.  The SQL constants state the results in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.text import CI_AI, resolve_collation
from tablewash.operators.rows import delete_matching
from tablewash.plans import analysis, cleaning, consistency, export, predict, reports
from tablewash.sources import tables
from tablewash.sources.layoffs import (
    RETRACTION_KEY, read_layoffs, read_retractions, table_path,
)
from tablewash.sources.workspace import materialize, run_dir


# Which column a company and a location should settle for all of their reports.
SETTLED_BY = {"company": "industry", "location": "country"}


def checked_layoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table, after checking it against the declared schema."""
    return reports.require_schema(spark.read.parquet(table_path(data_dir, "layoffs")))


def cleaned_layoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned reports, computed where they are read."""
    return cleaned_with_collation(spark, data_dir)[0]


def cleaned_with_collation(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str | None]:
    """The cleaned plan and the key collation resolved on the raw values it derives from."""
    raw = checked_layoffs(spark, data_dir)
    coll = resolve_collation(raw)
    return cleaning.clean_layoffs(raw, collation=coll), coll


def clean_layoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reports to the analysis-ready table, with staging and result written."""
    run = run_dir(spark, "clean_layoffs")
    staged = tables.stage_copy(checked_layoffs(spark, data_dir), f"{run}/staging")
    return tables.write_table(cleaning.clean_layoffs(staged), f"{run}/cleaned")


def clean_layoffs_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning with company names trimmed right after duplicate removal."""
    run = run_dir(spark, "clean_layoffs_trimmed")
    cleaned = cleaning.clean_layoffs(checked_layoffs(spark, data_dir), trim_company=True)
    return tables.write_table(cleaned, f"{run}/cleaned")


def clean_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning repeated until no two rows are equal any more."""
    return cleaning.clean_until_stable(checked_layoffs(spark, data_dir))


def trace_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the cleaning did with every raw report, and the values that its group has afterwards."""
    return cleaning.trace_cleaning(checked_layoffs(spark, data_dir))


def least_change_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table with one industry per company and one country per location, changed as little as possible."""
    cleaned, coll = cleaned_with_collation(spark, data_dir)
    cleaned = materialize(cleaned, "cleaned")
    repaired = tables.write_table(consistency.repair_by_majority(cleaned, SETTLED_BY, coll),
                                  f"{run_dir(spark, 'least_change_repair')}/repaired")
    left = {key: n for key, n in consistency.contradictions(repaired, SETTLED_BY, coll).items() if n}
    if left:
        raise ValueError(f"contradictions left: {left}")
    return repaired


def cleaning_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left and values changed by each of the seven cleaning steps."""
    return cleaning.cleaning_step_counts(checked_layoffs(spark, data_dir))


def validate_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the defects the cleaning should have removed, over its result."""
    cleaned, coll = cleaned_with_collation(spark, data_dir)
    return reports.validate_clean(materialize(cleaned, "cleaned"), collation=coll)


def apply_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdrawn reports removed from the raw table, then the rest cleaned and written."""
    raw, retractions = checked_layoffs(spark, data_dir), read_retractions(spark, data_dir)
    coll = resolve_collation(raw)
    if coll != resolve_collation(retractions, RETRACTION_KEY):
        coll = CI_AI
    kept = materialize(delete_matching(raw, retractions, RETRACTION_KEY, collation=coll), "kept_reports")
    return tables.write_table(cleaning.clean_layoffs(kept, collation=coll),
                              f"{run_dir(spark, 'apply_retractions')}/cleaned")


def retraction_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct retraction: how many retraction rows and how many reports it matches."""
    raw, retractions = read_layoffs(spark, data_dir), read_retractions(spark, data_dir)
    coll = resolve_collation(raw, RETRACTION_KEY)
    if coll != resolve_collation(retractions, RETRACTION_KEY):
        coll = CI_AI
    return reports.retraction_match_counts(raw, retractions, RETRACTION_KEY, collation=coll)


def export_clean_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table as one folder per year of the layoff date; summarise the folders.

    Returns one row per year folder of the export as read back.
    """
    location = f"{run_dir(spark, 'export_clean_by_year')}/by_year"
    export.export_by_year(cleaned_layoffs(spark, data_dir), location)
    return export.export_summary(export.read_export(spark, location))


def laid_off_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """People laid off per company over the cleaned table."""
    cleaned, coll = cleaned_with_collation(spark, data_dir)
    return analysis.laid_off_by_company(cleaned, collation=coll)


def laid_off_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """People laid off per country and year over the cleaned table."""
    cleaned, coll = cleaned_with_collation(spark, data_dir)
    return analysis.laid_off_by_country_year(cleaned, collation=coll)


def monthly_rolling_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """People laid off per month with the running total."""
    return analysis.monthly_rolling_total(cleaned_layoffs(spark, data_dir))


def top_companies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The companies in the top five ranks of people laid off, per year."""
    cleaned, coll = cleaned_with_collation(spark, data_dir)
    return analysis.top_companies_per_year(cleaned, collation=coll)


# --- DuckDB statements of the same results -------------------------------------------------

_CI = ["company", "location", "industry", "percentage_laid_off", "date", "stage", "country"]
_COLS = ["company", "location", "industry", "total_laid_off", "percentage_laid_off", "date", "stage",
         "country", "funds_raised_millions"]


def _ci(c: str) -> str:
    return f"lower(strip_accents({c}))" if c in _CI else c


def cleaned_sql(source: str = "layoffs", trim_company: bool = False) -> str:
    """DuckDB text of the cleaning over the relation ``source``."""
    part = ", ".join(_ci(c) for c in _COLS)
    order = ", ".join(f"{c} NULLS FIRST" for c in _COLS)
    trimmed = "trim(company, ' ')" if trim_company else "company"
    return rf"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS rn FROM ({source})),
d AS (SELECT * EXCLUDE (rn) REPLACE ({trimmed} AS company, nullif(industry, '') AS industry)
      FROM ranked WHERE rn = 1),
donor AS (
  SELECT lower(strip_accents(company)) AS ck, min(industry) AS v FROM d
  WHERE company IS NOT NULL AND industry IS NOT NULL GROUP BY 1),
f AS (SELECT d.* REPLACE (coalesce(d.industry, donor.v) AS industry)
      FROM d LEFT JOIN donor ON lower(strip_accents(d.company)) = donor.ck),
s AS (
  SELECT * REPLACE (
    CASE WHEN lower(strip_accents(industry)) IN ('crypto currency', 'cryptocurrency')
         THEN 'Crypto' ELSE industry END AS industry,
    regexp_replace(country, '\.+$', '') AS country,
    CASE WHEN regexp_full_match(date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
         THEN try_strptime(date, '%m/%d/%Y')::DATE END AS date)
  FROM f)
SELECT * FROM s WHERE NOT (total_laid_off IS NULL AND percentage_laid_off IS NULL)
"""


CLEANED_REPORTS_SQL = cleaned_sql()

_FOLDED_KEY = ", ".join(_ci(c) for c in _COLS)
_SMALLEST_FIRST = ", ".join(f"{c} NULLS FIRST" for c in _COLS)
CLEANING_TRACE_SQL = rf"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {_FOLDED_KEY} ORDER BY {_SMALLEST_FIRST}) AS rn,
         dense_rank() OVER (ORDER BY {_FOLDED_KEY}) AS grp FROM layoffs),
d AS (SELECT * REPLACE (nullif(industry, '') AS industry) FROM ranked WHERE rn = 1),
donor AS (SELECT lower(strip_accents(company)) AS ck, min(industry) AS v FROM d
          WHERE company IS NOT NULL AND industry IS NOT NULL GROUP BY 1),
s AS (
  SELECT grp, total_laid_off IS NULL AND percentage_laid_off IS NULL AS unusable,
         CASE WHEN lower(strip_accents(coalesce(industry, v))) IN ('crypto currency', 'cryptocurrency')
              THEN 'Crypto' ELSE coalesce(industry, v) END AS clean_industry,
         regexp_replace(country, '\.+$', '') AS clean_country,
         CASE WHEN regexp_full_match(date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
              THEN try_strptime(date, '%m/%d/%Y')::DATE END AS clean_date
  FROM d LEFT JOIN donor ON lower(strip_accents(d.company)) = donor.ck)
SELECT {", ".join(_COLS)},
       CASE WHEN unusable THEN 'no_measure' WHEN rn = 1 THEN 'kept' ELSE 'duplicate' END AS outcome,
       clean_industry, clean_country, clean_date
FROM ranked JOIN s USING (grp)
"""
REPAIRED_REPORTS_SQL = f"""
WITH c AS ({CLEANED_REPORTS_SQL}),
i AS (SELECT lower(strip_accents(company)) AS k, industry AS v, count(*) AS n FROM c
      WHERE company IS NOT NULL AND industry IS NOT NULL GROUP BY ALL),
i1 AS (SELECT k, v FROM i QUALIFY row_number() OVER (PARTITION BY k ORDER BY n DESC, v) = 1),
l AS (SELECT lower(strip_accents(location)) AS k, country AS v, count(*) AS n FROM c
      WHERE location IS NOT NULL AND country IS NOT NULL GROUP BY ALL),
l1 AS (SELECT k, v FROM l QUALIFY row_number() OVER (PARTITION BY k ORDER BY n DESC, v) = 1)
SELECT c.* REPLACE (coalesce(i1.v, industry) AS industry, coalesce(l1.v, country) AS country),
       industry AS old_industry, country AS old_country
FROM c LEFT JOIN i1 ON lower(strip_accents(company)) = i1.k LEFT JOIN l1 ON lower(strip_accents(location)) = l1.k
"""
CLEANED_REPORTS_TRIMMED_SQL = cleaned_sql(trim_company=True)

NOT_RETRACTED_SOURCE = """
SELECT l.* FROM layoffs l
WHERE NOT EXISTS (
  SELECT 1 FROM layoff_retractions r
  WHERE lower(strip_accents(r.company)) = lower(strip_accents(l.company))
    AND lower(strip_accents(r.location)) = lower(strip_accents(l.location))
    AND lower(strip_accents(r.date)) = lower(strip_accents(l.date))
    AND r.total_laid_off = l.total_laid_off)
"""
CLEANED_AFTER_RETRACTIONS_SQL = cleaned_sql(NOT_RETRACTED_SOURCE)

def _ci_cleaned(c: str) -> str:
    return c if c == "date" else _ci(c)


_STABLE_PART = ", ".join(_ci_cleaned(c) for c in _COLS)
_STABLE_ORDER = ", ".join(f"{c} NULLS FIRST" for c in _COLS)
CLEANED_UNTIL_STABLE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {_STABLE_PART} ORDER BY {_STABLE_ORDER}) AS rn
  FROM ({CLEANED_REPORTS_SQL})) WHERE rn = 1
"""

LAID_OFF_BY_COMPANY_SQL = f"""
SELECT min(company) AS company, count(*)::BIGINT AS n_reports, sum(total_laid_off)::BIGINT AS total_laid_off,
       min(date) AS first_date, max(date) AS last_date
FROM ({CLEANED_REPORTS_SQL}) GROUP BY lower(strip_accents(company))
"""

LAID_OFF_BY_COUNTRY_YEAR_SQL = f"""
SELECT min(country) AS country, year(date)::INTEGER AS year, count(*)::BIGINT AS n_reports,
       sum(total_laid_off)::BIGINT AS total_laid_off
FROM ({CLEANED_REPORTS_SQL}) GROUP BY lower(strip_accents(country)), year(date)
"""

MONTHLY_ROLLING_TOTAL_SQL = f"""
WITH m AS (
  SELECT date_trunc('month', date)::DATE AS month, coalesce(sum(total_laid_off), 0)::BIGINT AS month_total
  FROM ({CLEANED_REPORTS_SQL}) WHERE date IS NOT NULL GROUP BY 1)
SELECT month, month_total, sum(month_total) OVER (ORDER BY month)::BIGINT AS running_total FROM m
"""

TOP_COMPANIES_PER_YEAR_SQL = f"""
WITH t AS (
  SELECT year(date)::INTEGER AS year, min(company) AS company, sum(total_laid_off)::BIGINT AS total_laid_off
  FROM ({CLEANED_REPORTS_SQL})
  WHERE date IS NOT NULL AND company IS NOT NULL AND total_laid_off IS NOT NULL
  GROUP BY year(date), lower(strip_accents(company))),
r AS (SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY total_laid_off DESC)::INTEGER AS ranking FROM t)
SELECT * FROM r WHERE ranking <= 5
"""

EXPORT_YEAR_COUNTS_SQL = f"""
SELECT year(date)::INTEGER AS year, count(*)::BIGINT AS n_rows FROM ({CLEANED_REPORTS_SQL}) GROUP BY 1
"""

RETRACTION_MATCH_COUNTS_SQL = """
WITH t AS (
  SELECT lower(strip_accents(company)) AS ck, lower(strip_accents(location)) AS lk,
         lower(strip_accents(date)) AS dk, total_laid_off AS tk,
         min(company) AS company, min(location) AS location, min(date) AS date,
         min(total_laid_off) AS total_laid_off, count(*)::BIGINT AS n_retractions
  FROM layoff_retractions GROUP BY 1, 2, 3, 4),
m AS (
  SELECT lower(strip_accents(company)) AS ck, lower(strip_accents(location)) AS lk,
         lower(strip_accents(date)) AS dk, total_laid_off AS tk, count(*) AS n
  FROM layoffs GROUP BY 1, 2, 3, 4)
SELECT t.company, t.location, t.date, t.total_laid_off, t.n_retractions,
       coalesce(m.n, 0)::BIGINT AS n_matched
FROM t LEFT JOIN m ON t.ck = m.ck AND t.lk = m.lk AND t.dk = m.dk AND t.tk = m.tk
"""

CLEANING_STEP_COUNTS_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY lower(strip_accents(company)), lower(strip_accents(location)),
      lower(strip_accents(industry)), total_laid_off, lower(strip_accents(percentage_laid_off)),
      lower(strip_accents(date)), lower(strip_accents(stage)), lower(strip_accents(country)),
      funds_raised_millions
    ORDER BY company NULLS FIRST, location NULLS FIRST, industry NULLS FIRST, total_laid_off NULLS FIRST,
      percentage_laid_off NULLS FIRST, date NULLS FIRST, stage NULLS FIRST, country NULLS FIRST,
      funds_raised_millions NULLS FIRST) AS rn FROM layoffs),
d AS (SELECT * EXCLUDE (rn), industry AS i2, nullif(industry, '') AS i3 FROM ranked WHERE rn = 1),
donor AS (
  SELECT lower(strip_accents(company)) AS ck, min(i3) AS v FROM d
  WHERE company IS NOT NULL AND i3 IS NOT NULL GROUP BY 1),
f AS (SELECT d.*, coalesce(d.i3, donor.v) AS i4 FROM d LEFT JOIN donor ON lower(strip_accents(d.company)) = donor.ck),
s AS (
  SELECT *,
    CASE WHEN lower(strip_accents(i4)) IN ('crypto currency', 'cryptocurrency') THEN 'Crypto' ELSE i4 END AS i5,
    regexp_replace(country, '\.+$', '') AS c6,
    CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime(date, '%m/%d/%Y')::DATE END AS d7
  FROM f),
t AS (
  SELECT count(*) AS r1,
    count(*) FILTER (WHERE i2 IS DISTINCT FROM i3) AS c2,
    count(*) FILTER (WHERE i3 IS DISTINCT FROM i4) AS c3,
    count(*) FILTER (WHERE i4 IS DISTINCT FROM i5) AS c4,
    count(*) FILTER (WHERE country IS DISTINCT FROM c6) AS c5,
    count(*) FILTER (WHERE date IS NOT NULL AND d7 IS NULL) AS c6,
    count(*) FILTER (WHERE NOT (total_laid_off IS NULL AND percentage_laid_off IS NULL)) AS r7
  FROM s)
SELECT * FROM (
  SELECT 1 AS step_no, 'drop_duplicates' AS step_name, r1 AS rows_out, 0 AS values_changed FROM t
  UNION ALL SELECT 2, 'blank_to_null', r1, c2 FROM t
  UNION ALL SELECT 3, 'fill_industry', r1, c3 FROM t
  UNION ALL SELECT 4, 'standardize_crypto', r1, c4 FROM t
  UNION ALL SELECT 5, 'trim_country', r1, c5 FROM t
  UNION ALL SELECT 6, 'parse_date', r1, c6 FROM t
  UNION ALL SELECT 7, 'drop_no_measure', r7, 0 FROM t)
"""

VALIDATE_CLEAN_SQL = f"""
WITH c AS ({CLEANED_REPORTS_SQL}),
donor AS (SELECT DISTINCT lower(strip_accents(company)) AS ck FROM c
          WHERE company IS NOT NULL AND industry IS NOT NULL),
g AS (SELECT count(*) AS n FROM c GROUP BY {', '.join(_ci_cleaned(x) for x in _COLS)})
SELECT 'blank_industry' AS check_name, count(*) FILTER (WHERE industry = '')::BIGINT AS n_violations FROM c
UNION ALL SELECT 'fillable_null_industry', count(*)::BIGINT FROM c JOIN donor
  ON lower(strip_accents(c.company)) = donor.ck WHERE c.industry IS NULL
UNION ALL SELECT 'variant_crypto', count(*) FILTER (
  WHERE lower(strip_accents(industry)) IN ('crypto currency', 'cryptocurrency'))::BIGINT FROM c
UNION ALL SELECT 'trailing_period_country', count(*) FILTER (WHERE ends_with(country, '.'))::BIGINT FROM c
UNION ALL SELECT 'no_measure', count(*) FILTER (
  WHERE total_laid_off IS NULL AND percentage_laid_off IS NULL)::BIGINT FROM c
UNION ALL SELECT 'duplicate_rows', coalesce(sum(n - 1), 0)::BIGINT FROM g
"""


def predict_missing_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reports still lacking an industry, each with a suggested one."""
    cleaned, coll = cleaned_with_collation(spark, data_dir)
    return predict.predict_missing_industry(materialize(cleaned, "cleaned"), collation=coll)


def laid_off_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """People laid off per industry over the cleaned table."""
    cleaned, coll = cleaned_with_collation(spark, data_dir)
    return analysis.laid_off_by_group(cleaned, "industry", collation=coll)


def laid_off_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """People laid off per funding stage over the cleaned table."""
    cleaned, coll = cleaned_with_collation(spark, data_dir)
    return analysis.laid_off_by_group(cleaned, "stage", collation=coll)


def _by_group_sql(col: str) -> str:
    return f"""
SELECT min({col}) AS {col}, count(*)::BIGINT AS n_reports, sum(total_laid_off)::BIGINT AS total_laid_off
FROM ({CLEANED_REPORTS_SQL}) GROUP BY lower(strip_accents({col}))
"""


LAID_OFF_BY_INDUSTRY_SQL = _by_group_sql("industry")
LAID_OFF_BY_STAGE_SQL = _by_group_sql("stage")


def industry_prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the industry suggestions, per fold of companies, beside a baseline."""
    cleaned, coll = cleaned_with_collation(spark, data_dir)
    cleaned = materialize(cleaned, "cleaned")
    folds = [predict.holdout_accuracy(cleaned, fold=f, collation=coll)
             .withColumn("fold", F.lit(f)) for f in range(5)]
    out = folds[0]
    for f in folds[1:]:
        out = out.unionByName(f)
    return out.select("fold", "n", "model_accuracy", "baseline_accuracy")


def company_layoff_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's rounds of layoffs, their size and the days between them."""
    cleaned, coll = cleaned_with_collation(spark, data_dir)
    return analysis.company_layoff_rounds(cleaned, collation=coll)


COMPANY_ROUNDS_SQL = f"""
WITH c AS (
  SELECT *, lower(strip_accents(company)) AS ck, min(company) OVER (PARTITION BY lower(strip_accents(company))) AS name
  FROM ({CLEANED_REPORTS_SQL}) WHERE company IS NOT NULL AND date IS NOT NULL),
g AS (SELECT *, date - lag(date) OVER (PARTITION BY ck ORDER BY date) AS gap FROM c),
r AS (SELECT *, sum(CASE WHEN gap <= 30 THEN 0 ELSE 1 END)
        OVER (PARTITION BY ck ORDER BY date RANGE UNBOUNDED PRECEDING)::INTEGER AS round_no FROM g),
t AS (SELECT ck, name, round_no, min(date) AS first_date, max(date) AS last_date, count(*)::BIGINT AS n_reports,
        sum(total_laid_off)::BIGINT AS total_laid_off FROM r GROUP BY ALL)
SELECT name AS company, round_no, first_date, last_date, n_reports, total_laid_off,
       (first_date - lag(last_date) OVER (PARTITION BY ck ORDER BY round_no))::INTEGER AS days_since_previous
FROM t
"""


def repeat_layoff_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely companies stay without another round of layoffs, by days since their last one."""
    cleaned, coll = cleaned_with_collation(spark, data_dir)
    return analysis.repeat_layoff_chance(materialize(analysis.company_layoff_rounds(cleaned, collation=coll), "rounds"))


REPEAT_CHANCE_SQL = f"""
WITH r AS ({COMPANY_ROUNDS_SQL}),
w AS (SELECT round_no, lead(first_date) OVER (PARTITION BY company ORDER BY round_no) AS next_date, last_date,
        max(last_date) OVER () AS until FROM r),
d AS (SELECT round_no, (coalesce(next_date, until) - last_date)::INTEGER AS days, next_date IS NOT NULL AS ended FROM w),
e AS (SELECT DISTINCT round_no, days FROM d WHERE ended),
n AS (SELECT e.round_no, e.days, count(*) AS n_waiting, count(*) FILTER (WHERE ended AND d.days = e.days) AS n_next
      FROM e JOIN d ON d.round_no = e.round_no AND d.days >= e.days GROUP BY ALL)
SELECT *, product(1 - n_next / n_waiting) OVER (PARTITION BY round_no ORDER BY days) AS share_waiting FROM n
"""
