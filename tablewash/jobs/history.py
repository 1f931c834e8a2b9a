"""Jobs that follow the report data over time, and the full refresh of the analysis table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.functions.text import CI_AI, resolve_collation
from tablewash.jobs.cleaning import CLEANED_REPORTS_SQL, checked_layoffs, cleaned_sql
from tablewash.operators.rows import delete_matching
from tablewash.plans import history, reports
from tablewash.plans.cleaning import clean_layoffs
from tablewash.plans.exports import load_exports
from tablewash.sources.layoffs import (
    REPORT_NAMES, RETRACTION_KEY, read_batches, read_country_aliases, read_csv_lines, read_industry_aliases,
    read_retractions, report_columns,
)
from tablewash.sources.tables import write_table
from tablewash.sources.workspace import materialize, run_dir


def shared_collation(*tables: DataFrame) -> str | None:
    """The fast comparison keys if the text of every table allows them, else the collation itself."""
    found = {resolve_collation(table) for table in tables}
    return found.pop() if len(found) == 1 else CI_AI


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when until when each distinct report counted, written as a table to look past states up in."""
    raw, batches, retractions = checked_layoffs(spark, data_dir), read_batches(spark, data_dir), read_retractions(spark, data_dir)
    coll = shared_collation(raw, report_columns(batches), retractions.select(*RETRACTION_KEY))
    return write_table(history.report_history(raw, batches, retractions, coll), f"{run_dir(spark, 'report_history')}/history")


def cleaned_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that deliveries and retractions added to the cleaned table or took from it, written as a change list."""
    raw, batches, retractions = checked_layoffs(spark, data_dir), read_batches(spark, data_dir), read_retractions(spark, data_dir)
    received = raw.unionByName(report_columns(batches))
    coll = shared_collation(received, retractions.select(*RETRACTION_KEY))
    kept = materialize(delete_matching(received, retractions, RETRACTION_KEY, collation=coll), "kept_reports")
    new = clean_layoffs(kept, collation=coll)
    changes = history.table_changes(clean_layoffs(raw, collation=coll), new)
    return write_table(changes, f"{run_dir(spark, 'cleaned_table_changes')}/changes")


def refresh_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis table rebuilt from the first load, deliveries, export files and retractions, checked and written.

    Bad export lines go to a quarantine table with their reason.
    """
    run = run_dir(spark, "refresh_analysis_table")
    exported = load_exports(read_csv_lines(spark, data_dir), f"{run}/exports").reports.select(*REPORT_NAMES)
    received = checked_layoffs(spark, data_dir).unionByName(report_columns(read_batches(spark, data_dir))).unionByName(exported)
    retractions = read_retractions(spark, data_dir)
    industries, countries = read_industry_aliases(spark, data_dir), read_country_aliases(spark, data_dir)
    coll = shared_collation(received, retractions.select(*RETRACTION_KEY), industries, countries)
    table = write_table(history.analysis_table(received, retractions, industries, countries, coll), f"{run}/analysis")
    found = {r.check_name: r.n_violations for r in reports.validate_clean(table, collation=coll).collect() if r.n_violations}
    if found:
        raise ValueError(f"the analysis table has defects: {found}")
    return table


_REPORT_COLS = ", ".join(REPORT_NAMES)
_TEXT = [c for c in REPORT_NAMES if c not in ("total_laid_off", "funds_raised_millions")]


def _folded(names: list[str], table: str = "") -> list[str]:
    return [f"lower(strip_accents({table}{c}))" if c in _TEXT else f"{table}{c}" for c in names]


REPORT_HISTORY_SQL = f"""
WITH a AS (
  SELECT {_REPORT_COLS}, NULL::TIMESTAMPTZ AS seen, true AS first_load FROM layoffs
  UNION ALL SELECT {_REPORT_COLS}, received_at::TIMESTAMPTZ, false FROM layoff_batches),
r AS (
  SELECT {_REPORT_COLS},
         CASE WHEN NOT bool_or(first_load) OVER g THEN min(seen) OVER g END AS known_from,
         row_number() OVER (PARTITION BY {", ".join(_folded(REPORT_NAMES))}
                            ORDER BY {", ".join(f"{c} NULLS FIRST" for c in REPORT_NAMES)}) AS rn
  FROM a WINDOW g AS (PARTITION BY {", ".join(_folded(REPORT_NAMES))})),
w AS (SELECT {", ".join(f"{c} AS k{i}" for i, c in enumerate(_folded(RETRACTION_KEY)))}, min(retracted_at::TIMESTAMPTZ) AS gone
      FROM layoff_retractions GROUP BY {", ".join(_folded(RETRACTION_KEY))})
SELECT {_REPORT_COLS}, known_from, CASE WHEN gone IS NOT NULL THEN greatest(gone, known_from) END AS known_until
FROM r LEFT JOIN w ON {" AND ".join(f"{c} = k{i}" for i, c in enumerate(_folded(RETRACTION_KEY, "r.")))}
WHERE rn = 1
"""

def _not_withdrawn(received: str) -> str:
    return f"""
SELECT l.* FROM ({received}) l WHERE NOT EXISTS (SELECT 1 FROM layoff_retractions r WHERE
  {" AND ".join(f"{a} = {b}" for a, b in zip(_folded(RETRACTION_KEY, "r."), _folded(RETRACTION_KEY, "l.")))})
"""


_RECEIVED = f"SELECT {_REPORT_COLS} FROM layoffs UNION ALL SELECT {_REPORT_COLS} FROM layoff_batches"
CLEANED_CHANGES_SQL = f"""
WITH n AS (
  SELECT *, -1 AS n FROM ({CLEANED_REPORTS_SQL}) UNION ALL SELECT *, 1 FROM ({cleaned_sql(_not_withdrawn(_RECEIVED))})),
s AS (SELECT {_REPORT_COLS}, sum(n)::BIGINT AS n FROM n GROUP BY ALL)
SELECT {_REPORT_COLS}, CASE WHEN n > 0 THEN 'added' ELSE 'removed' END AS change, abs(n) AS n_rows FROM s WHERE n <> 0
"""

# ``exported_reports`` holds the good lines of the export files.
ANALYSIS_TABLE_SQL = rf"""
WITH c AS ({cleaned_sql(_not_withdrawn(f"{_RECEIVED} UNION ALL SELECT {_REPORT_COLS} FROM exported_reports"))}),
i AS (SELECT lower(strip_accents(alias)) AS k, min(industry) AS v FROM industry_aliases GROUP BY 1),
l AS (SELECT lower(strip_accents(regexp_replace(alias, '\.+$', ''))) AS k, min(country) AS v FROM country_aliases GROUP BY 1),
s AS (
  SELECT c.* REPLACE (coalesce(i.v, c.industry) AS industry, coalesce(l.v, c.country) AS country)
  FROM c LEFT JOIN i ON lower(strip_accents(c.industry)) = i.k LEFT JOIN l ON lower(strip_accents(c.country)) = l.k)
SELECT * FROM s QUALIFY row_number() OVER (
  PARTITION BY {", ".join(c if c == "date" else f for c, f in zip(REPORT_NAMES, _folded(REPORT_NAMES)))}
  ORDER BY {", ".join(f"{c} NULLS FIRST" for c in REPORT_NAMES)}) = 1
"""
