"""Reports that guide and check the cleaning: profiles, audits and validations.

Every report is an aggregation, so partial (map-side) aggregation shrinks the
data before any shuffle; no report collects a group's rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tablewash.functions.dates import date_format_class, parse_date_text
from tablewash.functions.text import (
    CI_AI, keyed, order_collation, resolve_name, strip_spaces, text_key,
)
from tablewash.functions.names import name_key
from tablewash.operators.duplicates import duplicate_counts
from tablewash.operators.missing import peer_values
from tablewash.operators.similarity import connected_components, one_edit_links
from tablewash.plans.cleaning import (
    DATE_PATTERN, country_has_trailing_suffix, crypto_variant,
)
from tablewash.sources.layoffs import MEASURES, RAW_SCHEMA
from tablewash.sources.workspace import materialize


def _q(c: str) -> str:
    return f"`{c}`"


def _rows(items: list[Column]) -> Column:
    return F.explode(F.array(*items))


def distinct_values(df: DataFrame, col: str, collation: str | None = CI_AI) -> DataFrame:
    """A column's distinct values in order, NULL first, one row per collated value.

    Each value shows its code-point-smallest spelling.  Exact copies collapse in
    a hash aggregation first, so the collated grouping sees only spellings.
    """
    name = resolve_name(df, col)
    spellings = df.select(F.col(_q(name))).distinct()
    k, kn = keyed(spellings, [name], collation, prefix="_dv")
    out = k.groupBy(*kn).agg(F.min(_q(name)).alias(name))
    order = text_key(F.col(_q(name)), order_collation(collation))
    return out.orderBy(order.asc_nulls_first(), F.col(_q(name)).asc_nulls_first()).select(name)


def preview_change(df: DataFrame, col: str, change: Column, collation: str | None = CI_AI) -> DataFrame:
    """Each distinct value beside its changed value, before an update is applied.

    Pairs equal in both columns under the collation are one pair, shown by its
    code-point-smallest spelling.
    """
    name = resolve_name(df, col)
    pairs = df.select(F.col(_q(name)).alias("before"), change.alias("after")).distinct()
    k, kn = keyed(pairs, ["before", "after"], collation, prefix="_pc")
    return k.groupBy(*kn).agg(F.min(F.struct("before", "after")).alias("p")).select("p.before", "p.after")


def profile_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows in the table, NULLs, and blanks (exactly ``''``; 0 for non-text)."""
    cols = [resolve_name(df, c) for c in (cols or df.columns)]
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(_q(c)).isNull()).alias(f"_null{i}"))
        blank = F.count_if(F.col(_q(c)) == F.lit("")) if c in strings else F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"_blank{i}"))
    totals = df.agg(*aggs)
    return totals.select(_rows([
        F.struct(F.lit(c).alias("column_name"), F.col("_n").alias("n_rows"),
                 F.col(f"_null{i}").alias("n_null"), F.col(f"_blank{i}").alias("n_blank"))
        for i, c in enumerate(cols)]).alias("r")).select("r.*")


def validate_schema(df: DataFrame, declared: StructType = RAW_SCHEMA) -> DataFrame:
    """Compare a table's columns and types with a declared schema.

    One row per column name found in either (names compare ignoring case):
    ``column_name``, ``expected_type``, ``actual_type`` and ``status`` ('ok',
    'type_mismatch', 'missing' or 'unexpected').  Only the schema is read.
    """
    actual = {f.name.lower(): f for f in df.schema.fields}
    seen = set()
    rows = []
    for f in declared.fields:
        seen.add(f.name.lower())
        a = actual.get(f.name.lower())
        exp = f.dataType.simpleString()
        if a is None:
            rows.append((f.name, exp, None, "missing"))
        else:
            act = a.dataType.simpleString()
            rows.append((f.name, exp, act, "ok" if act == exp else "type_mismatch"))
    for f in df.schema.fields:
        if f.name.lower() not in seen:
            rows.append((f.name, None, f.dataType.simpleString(), "unexpected"))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, expected_type string, actual_type string, status string")


def require_schema(df: DataFrame, declared: StructType = RAW_SCHEMA) -> DataFrame:
    """Return ``df`` projected to the declared schema, or raise if any column is off."""
    actual = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        a = actual.get(f.name.lower())
        if a is None:
            problems.append(f"{f.name}: missing")
        elif a.dataType != f.dataType:
            problems.append(f"{f.name}: {a.dataType.simpleString()} is not {f.dataType.simpleString()}")
    extra = set(actual) - {f.name.lower() for f in declared.fields}
    problems += [f"{actual[e].name}: unexpected" for e in sorted(extra)]
    if problems:
        raise ValueError("raw table does not match the declared schema: " + "; ".join(problems))
    return df.select(*[F.col(_q(actual[f.name.lower()].name)).alias(f.name) for f in declared.fields])


def quarantine_bad_dates(df: DataFrame, col: str = "date", pattern: str = DATE_PATTERN) -> DataFrame:
    """Rows whose date text is not NULL and does not parse under ``pattern``."""
    c = F.col(_q(resolve_name(df, col)))
    return df.filter(c.isNotNull() & parse_date_text(c, pattern).isNull())


def date_format_survey(df: DataFrame, col: str = "date") -> DataFrame:
    """How the date text is written: rows per layout class."""
    c = F.col(_q(resolve_name(df, col)))
    return df.groupBy(date_format_class(c).alias("format_name")).agg(F.count(F.lit(1)).alias("n_rows"))


def spelling_variants(df: DataFrame, cols: Sequence[str], collation: str | None = CI_AI) -> DataFrame:
    """Values written in several ways, per column, for a person to review.

    Non-NULL values equal after trimming spaces, under the collation, form a
    group; groups with two or more raw spellings are listed with their
    code-point-smallest trimmed spelling, spellings and rows.
    """
    names = [resolve_name(df, c) for c in cols]
    long = df.select(_rows([F.struct(F.lit(c).alias("column_name"), F.col(_q(c)).cast("string").alias("v"))
                            for c in names]).alias("r")).select("r.*").filter(F.col("v").isNotNull())
    raw = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    raw = raw.withColumn("t", strip_spaces(F.col("v")))
    return (raw.groupBy("column_name", text_key(F.col("t"), collation).alias("_k"))
            .agg(F.min("t").alias("spelling"), F.count(F.lit(1)).alias("n_spellings"),
                 F.sum("n").alias("n_rows"))
            .filter(F.col("n_spellings") >= 2)
            .select("column_name", "spelling", "n_spellings", "n_rows"))


def conflicting_industries(df: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """Companies whose reports name two or more industries.

    Industries that are NULL, empty or only spaces are ignored.  Each company
    lists the code-point-smallest spelling of each industry, sorted.  The list
    holds distinct industries, not rows, so it stays small for any company.
    """
    ind = F.col("industry")
    use = df.filter(F.col("company").isNotNull() & ind.isNotNull() & (strip_spaces(ind) != F.lit("")))
    pairs = use.groupBy(text_key(F.col("company"), collation).alias("_c"),
                        text_key(ind, collation).alias("_i")).agg(
        F.min("company").alias("company"), F.min("industry").alias("industry"))
    return (pairs.groupBy("_c").agg(F.min("company").alias("company"),
                                     F.count(F.lit(1)).alias("n_industries"),
                                     F.sort_array(F.collect_list("industry")).alias("industries"))
            .filter(F.col("n_industries") >= 2).drop("_c"))


def duplicate_share_by_company(df: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """Per company with surplus copies: its rows and its surplus rows."""
    counts = duplicate_counts(df, ["company"], collation, min_surplus=1)
    return counts.select("company", "n_rows", (F.col("n_rows") - F.col("n_distinct")).alias("n_surplus"))


def audit_duplicates(df: DataFrame, keys: Sequence[str], collation: str | None = CI_AI) -> DataFrame:
    """Groups repeating on a partial key, and how many repeats are full copies.

    ``n_surplus`` is the group's rows minus its distinct rows on all columns; 0
    means the repeats are distinct reports that only share the partial key.
    """
    counts = duplicate_counts(df, keys, collation, min_rows=2)
    return counts.withColumn("n_surplus", F.col("n_rows") - F.col("n_distinct")).drop("n_distinct")


def retraction_match_counts(reports: DataFrame, retractions: DataFrame, keys: Sequence[str],
                            collation: str | None = CI_AI) -> DataFrame:
    """Per distinct retraction tuple: its retraction rows and the reports it matches.

    Tuples compare under the collation with NULL equal to NULL; a tuple with a
    NULL matches no report.  Reports are counted with repeats.
    """
    keys = list(keys)
    rk, rn = keyed(retractions.select(*[_q(k) for k in keys]), keys, collation, prefix="_rm")
    tuples = rk.groupBy(*rn).agg(*[F.min(_q(k)).alias(k) for k in keys],
                                 F.count(F.lit(1)).alias("n_retractions"))
    present = F.lit(True)
    for k in keys:
        present = present & F.col(_q(k)).isNotNull()
    lk, ln = keyed(reports.select(*[F.col(_q(k)).cast(retractions.schema[k].dataType).alias(k)
                                    for k in keys]).filter(present), keys, collation, prefix="_rm")
    matched = lk.groupBy(*ln).agg(F.count(F.lit(1)).alias("n_matched"))
    return (tuples.join(matched, on=rn, how="left")
            .select(*keys, "n_retractions", F.coalesce(F.col("n_matched"), F.lit(0)).alias("n_matched")))


def validate_clean(cleaned: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """Count the defects the cleaning should have removed, one row per check."""
    ind, country = F.col("industry"), F.col("country")

    def check(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("check_name"), value.cast("bigint").alias("n_violations"))

    simple = cleaned.agg(
        F.count_if(ind == F.lit("")).alias("blank_industry"),
        F.count_if(crypto_variant(ind, collation)).alias("variant_crypto"),
        F.count_if(country_has_trailing_suffix(country)).alias("trailing_period_country"),
        F.count_if(F.col(MEASURES[0]).isNull() & F.col(MEASURES[1]).isNull()).alias("no_measure"))
    simple = simple.select(_rows([check(c, F.col(c)) for c in simple.columns]).alias("r"))
    donors = materialize(peer_values(cleaned, "industry", ["company"], collation).select("_pv0"), "donors")
    gaps, gn = keyed(cleaned.filter(ind.isNull() & F.col("company").isNotNull()), ["company"],
                     collation, prefix="_pv")
    fillable = gaps.join(donors, on=gn, how="left_semi").agg(
        check("fillable_null_industry", F.count(F.lit(1))).alias("r"))
    full, fn = keyed(cleaned, list(cleaned.columns), collation, prefix="_vc")
    surplus = full.groupBy(*fn).agg(F.count(F.lit(1)).alias("_n")).agg(
        check("duplicate_rows", F.coalesce(F.sum(F.col("_n") - 1), F.lit(0))).alias("r"))
    order = {"blank_industry": 1, "fillable_null_industry": 2, "variant_crypto": 3,
             "trailing_period_country": 4, "no_measure": 5, "duplicate_rows": 6}
    out = simple.unionByName(fillable).unionByName(surplus).select("r.*")
    return out.orderBy(F.create_map(*[F.lit(x) for kv in order.items() for x in kv])[F.col("check_name")])


def company_name_clusters(df: DataFrame, min_length: int = 8) -> DataFrame:
    """Company name keys linked into clusters by single edits, for review before merging.

    Keys (see :func:`tablewash.functions.names.name_key`) of at least
    ``min_length`` characters one insert, delete or replace apart are linked;
    clusters are connected components.  One row per key in a cluster of two or
    more: ``name_key``, ``cluster`` (its smallest key) and ``n_rows``.
    """
    names = df.filter(F.col("company").isNotNull()).groupBy("company").agg(F.count(F.lit(1)).alias("_n"))
    keys = names.select(name_key("company").alias("name_key"), "_n") \
        .groupBy("name_key").agg(F.sum("_n").alias("n_rows"))
    keys = materialize(keys, "name_keys")
    links = one_edit_links(keys, "name_key", min_length)
    components = connected_components(links)
    return (components.join(keys, components["vertex"] == keys["name_key"])
            .select("name_key", F.col("component").alias("cluster"), F.col("n_rows").cast("bigint")))
