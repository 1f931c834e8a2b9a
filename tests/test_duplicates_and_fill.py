"""Laws of duplicate removal, numbering and filling, checked against plain Python.

Rows are generated from a tiny alphabet so that case and accent variants,
exact copies, NULLs, '' and ' ' collide often.  The spellings are made up.
"""

import collections
import unicodedata

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewash.functions.text import BINARY, CI_AI, CI_AI_FOLDED
from tablewash.operators import duplicates as dup
from tablewash.operators.missing import fill_from_peers

SCHEMA = "company string, industry string, n int"
TEXT = st.sampled_from([None, "", " ", "Café", "cafe", "Café", "CAFE", "Bolt", "bolt "])
INDUSTRY = st.sampled_from([None, "", " ", "Food", "food", "Retail"])
ROWS = st.lists(st.tuples(TEXT, INDUSTRY, st.sampled_from([None, 0, 1])), min_size=0, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def fold(v):
    if not isinstance(v, str):
        return v
    return "".join(c for c in unicodedata.normalize("NFD", v) if not unicodedata.combining(c)).lower()


def sort_key(row):
    return tuple((0, "") if v is None else (1, v) for v in row)


def expected_numbering(rows, key=lambda r: tuple(fold(v) for v in r)):
    groups = collections.defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    out = []
    for g in groups.values():
        for i, r in enumerate(sorted(g, key=sort_key), start=1):
            out.append(tuple(r) + (i,))
    return sorted(out, key=repr)


@SETTINGS
@given(ROWS)
def test_numbering_and_surplus(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = expected_numbering(rows)
    for coll in (CI_AI, CI_AI_FOLDED):
        got = sorted((tuple(r) for r in dup.number_duplicates(df, collation=coll).collect()), key=repr)
        assert got == want
        surplus = sorted((tuple(r) for r in dup.find_duplicate_rows(df, collation=coll).collect()), key=repr)
        assert surplus == [r for r in want if r[-1] >= 2]
        kept = sorted((tuple(r) + (1,) for r in dup.drop_duplicate_rows(df, collation=coll).collect()), key=repr)
        assert kept == [r for r in want if r[-1] == 1]
        # kept rows plus surplus rows are the input
        assert len(kept) + len(surplus) == len(rows)


@SETTINGS
@given(ROWS)
def test_binary_numbering(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((tuple(r) for r in dup.number_duplicates(df, collation=BINARY).collect()), key=repr)
    assert got == expected_numbering(rows, key=tuple)


@SETTINGS
@given(ROWS)
def test_dedup_is_idempotent_and_partition_free(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    once = dup.drop_duplicate_rows(df.repartition(5))
    twice = dup.drop_duplicate_rows(once.repartition(2))
    a = sorted((tuple(r) for r in once.collect()), key=repr)
    assert a == sorted((tuple(r) for r in twice.collect()), key=repr)
    assert a == sorted((tuple(r) for r in dup.drop_duplicate_rows(df.coalesce(1)).collect()), key=repr)


def test_long_runs_are_numbered_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(dup, "EXPAND_PIECE", 7)
    rows = [("Acme", "Food", 1)] * 40 + [("ACME", "Food", 1)] * 3 + [("Bolt", None, None)] * 9
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((tuple(r) for r in dup.number_duplicates(df).collect()), key=repr)
    assert got == expected_numbering(rows)


def expected_fill(rows):
    donors = {}
    for c, ind, _ in rows:
        if c is not None and ind is not None:
            k = fold(c)
            donors[k] = min(donors.get(k, ind), ind)
    return sorted(((c, ind if ind is not None or c is None else donors.get(fold(c)), n) for c, ind, n in rows),
                  key=repr)


@SETTINGS
@given(ROWS)
def test_fill_from_peers(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for coll in (CI_AI, CI_AI_FOLDED):
        out = fill_from_peers(df, "industry", ["company"], collation=coll)
        got = sorted((tuple(r) for r in out.collect()), key=repr)
        assert got == expected_fill(rows)
        again = sorted((tuple(r) for r in fill_from_peers(out, "industry", ["company"], coll).collect()), key=repr)
        assert again == got


def test_duplicate_counts_on_a_hot_group(spark):
    rows = [("Acme", "Food", 1)] * 50 + [("acme", "Food", 1)] * 5 + [("Acme", "Food", 2)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = dup.duplicate_counts(df, ["company"]).collect()
    assert [(r.company, r.n_rows, r.n_distinct) for r in got] == [("Acme", 56, 2)]


def test_empty_tables_pass_through(spark):
    from tablewash.plans.cleaning import clean_layoffs
    from tablewash.plans.estimates import approx_duplicate_share
    from tablewash.plans.reports import profile_nulls, validate_clean
    from tablewash.sources.layoffs import RAW_SCHEMA
    empty = spark.createDataFrame([], RAW_SCHEMA)
    assert clean_layoffs(empty).count() == 0
    assert dup.number_duplicates(empty).count() == 0
    assert dup.find_duplicate_rows(empty).count() == 0
    assert dup.duplicate_counts(empty, ["company"]).count() == 0
    assert {r.n_rows for r in profile_nulls(empty).collect()} == {0}
    assert {r.n_violations for r in validate_clean(clean_layoffs(empty)).collect()} == {0}
    assert approx_duplicate_share(empty).collect()[0].surplus_share == 0.0


def test_a_hot_company_is_split_when_filling(spark):
    """Four fifths of the reports are one company's; the join must deal its rows to several tasks."""
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 5 > 0, "Hot").otherwise(F.concat(F.lit("c"), F.col("id") % 997)).alias("company"),
        F.when(F.col("id") % 50 == 1, "Food").alias("industry"), F.sha2(F.col("id").cast("string"), 512).alias("note"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        filled = fill_from_peers(rows, "industry", ["company"], CI_AI_FOLDED)
        assert len(filled.collect()) == 60_000
        assert "SortMergeJoin(skew=true)" in filled._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_a_report_with_many_copies_is_traced_and_stays_stable(spark):
    from tablewash.plans.cleaning import clean_layoffs, clean_until_stable, trace_cleaning
    from tablewash.sources.layoffs import RAW_SCHEMA
    row = ("Acme", "Rome", None, 5, "0.1", "1/2/2023", "A", "Italy.", 3)
    rows = [row] * 300 + [("ACME", *row[1:])] * 3 + [("Acme", "Rome", "Food", None, None, None, None, None, None)] * 2
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    traced = trace_cleaning(df).groupBy("company", "outcome", "clean_industry", "clean_country").count().collect()
    assert {tuple(r) for r in traced} == {("ACME", "kept", "Food", "Italy", 1), ("ACME", "duplicate", "Food", "Italy", 2),
                                          ("Acme", "duplicate", "Food", "Italy", 300), ("Acme", "no_measure", "Food", None, 2)}
    once = clean_until_stable(df)
    assert once.count() == clean_layoffs(once).count() == 1


@pytest.mark.parametrize("collation", [CI_AI, CI_AI_FOLDED])
def test_duplicates_meet_in_one_of_many_tasks(spark, monkeypatch, collation):
    monkeypatch.setattr(dup, "LEAST_ROWS_PER_TASK", 10)
    monkeypatch.setattr(dup, "COMMON_ROWS", 100)
    names = ["Café", "CAFE", "cafe", None, "Bolt", "bolt"]
    rows = [(names[i % 6], "Food", i // 6 % 50) for i in range(600)] + [("Bolt", None, 1)] * 400 + [("BOLT", None, 1)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    kept = sorted((tuple(r) for r in dup.drop_duplicate_rows(df, collation=collation).collect()), key=repr)
    assert kept == [r[:-1] for r in expected_numbering(rows) if r[-1] == 1]


def test_no_task_sorts_a_whole_file_part_for_duplicates(spark, sf_small):
    df = spark.read.parquet(f"{sf_small}/layoffs.parquet")
    plan = dup.drop_duplicate_rows(df, collation=CI_AI_FOLDED)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    # The plan lists each step above the one that it reads from.
    assert plan.index("Sort [") < plan.index("Exchange") and "Aggregate" not in plan[plan.index("Exchange"):]


@pytest.mark.parametrize("collation", [CI_AI, CI_AI_FOLDED])
def test_copies_are_counted_in_tasks_of_bounded_size(spark, monkeypatch, collation):
    monkeypatch.setattr(dup, "LEAST_ROWS_PER_TASK", 10)
    monkeypatch.setattr(dup, "COMMON_ROWS", 100)
    rows = [("Café", "Food", 1), ("CAFE", "food", 1), ("cafe", None, 2), (None, None, 3), (None, None, 3)] + [("Bolt", None, 1)] * 400 + [("bolt", None, 1)]
    counts = dup.duplicate_counts(spark.createDataFrame(rows, SCHEMA), ["company"], collation)
    assert {tuple(r) for r in counts.collect()} == {("CAFE", 3, 2), (None, 2, 1), ("Bolt", 401, 1)}
    assert "REPARTITION_BY_NUM" in counts._jdf.queryExecution().executedPlan().toString()
