"""Jobs that compare the report table with outlets' reports and with its alias table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.functions.text import resolve_collation
from tablewash.jobs.cleaning import CLEANED_REPORTS_SQL, checked_layoffs
from tablewash.jobs.history import shared_collation
from tablewash.plans import outlets
from tablewash.plans.cleaning import clean_layoffs
from tablewash.sources.layoffs import REPORT_NAMES, read_industry_aliases, read_table, report_columns


def match_outlet_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company name that outlets write, with the company of the report table that it most likely means."""
    return outlets.match_outlet_companies(checked_layoffs(spark, data_dir), read_table(spark, data_dir, "outlet_reports"))


def outlet_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reports with the outlets that confirm them and the numbers those give."""
    raw, told = checked_layoffs(spark, data_dir), read_table(spark, data_dir, "outlet_reports")
    coll = shared_collation(raw, report_columns(told))
    return outlets.outlet_confirmations(clean_layoffs(raw, collation=coll), told, coll)


def industry_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry spellings that probably mean the same, beside what the alias table says."""
    raw = checked_layoffs(spark, data_dir)
    return outlets.industry_synonyms(raw, read_industry_aliases(spark, data_dir), resolve_collation(raw, ["company"]))


def _name_key(company: str) -> str:
    return rf"regexp_replace(lower(strip_accents({company})), '[^\p{{L}}\p{{N}}]', '', 'g')"


MATCHED_NAMES_SQL = f"""
WITH o AS (SELECT {_name_key("company")} AS outlet_key, count(DISTINCT report_id) AS n_reports
           FROM outlet_reports WHERE company IS NOT NULL GROUP BY 1),
l AS (SELECT DISTINCT {_name_key("company")} AS company_key FROM layoffs WHERE company IS NOT NULL),
p AS (SELECT outlet_key, company_key, levenshtein(outlet_key, company_key)::INTEGER AS edits FROM o JOIN l
      ON outlet_key = company_key OR (length(outlet_key) >= 8 AND length(company_key) >= 8
         AND abs(length(outlet_key) - length(company_key)) <= 2 AND levenshtein(outlet_key, company_key) <= 2)),
b AS (SELECT outlet_key, edits, min(company_key) AS company_key, count(*) AS n_nearest FROM p GROUP BY outlet_key, edits
      QUALIFY edits = min(edits) OVER (PARTITION BY outlet_key))
SELECT outlet_key, n_reports, company_key, edits, coalesce(n_nearest, 0) AS n_nearest
FROM o LEFT JOIN b USING (outlet_key) WHERE outlet_key <> ''
"""

CONFIRMATIONS_SQL = f"""
WITH c AS (SELECT *, row_number() OVER () AS id FROM ({CLEANED_REPORTS_SQL})),
o AS (SELECT outlet, location, total_laid_off, {_name_key("company")} AS k,
        CASE WHEN regexp_full_match(date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(date, '%m/%d/%Y')
             WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(date, '%Y-%m-%d') END::DATE AS day
      FROM (SELECT DISTINCT * FROM outlet_reports)),
m AS (SELECT c.id, count(DISTINCT o.outlet) AS n_outlets, count(*) AS n_outlet_reports,
        min(o.total_laid_off) AS lowest_total, max(o.total_laid_off) AS highest_total
      FROM c JOIN o ON {_name_key("c.company")} = o.k AND o.k <> '' AND o.day BETWEEN c.date AND c.date + 3
        AND coalesce(lower(strip_accents(c.location)) = lower(strip_accents(o.location)), true)
      GROUP BY c.id)
SELECT {", ".join(REPORT_NAMES)}, coalesce(n_outlets, 0) AS n_outlets, coalesce(n_outlet_reports, 0) AS n_outlet_reports,
       lowest_total, highest_total
FROM c LEFT JOIN m USING (id)
"""

INDUSTRY_SYNONYMS_SQL = """
WITH h AS (SELECT DISTINCT lower(strip_accents(company)) AS c, industry FROM layoffs
           WHERE company IS NOT NULL AND trim(industry, ' ') <> ''),
n AS (SELECT industry, count(*) AS n_companies FROM h GROUP BY 1),
s AS (SELECT a.industry, b.industry AS suggestion, count(*) AS n_shared FROM h a JOIN h b USING (c) GROUP BY ALL)
SELECT s.industry, n.n_companies, suggestion, n_shared, n_shared / n.n_companies AS share, i.industry AS listed_as
FROM s JOIN n ON s.industry = n.industry JOIN n larger ON suggestion = larger.industry AND larger.n_companies > n.n_companies
LEFT JOIN industry_aliases i ON i.alias = s.industry
QUALIFY row_number() OVER (PARTITION BY s.industry ORDER BY n_shared DESC, suggestion) = 1
"""
