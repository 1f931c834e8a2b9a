"""Physical plans stay JVM-side and shuffle-light; estimates hold their error bounds;
near duplicates, name clusters and industry suggestions agree with brute force."""

import itertools
import math
import os
import re

import duckdb
import pytest

from tablewash.functions.text import CI_AI_FOLDED
from tablewash.jobs import cleaning, estimates, inspect
from tablewash.operators.duplicates import drop_duplicate_rows
from tablewash.operators.similarity import connected_components, near_duplicate_pairs, one_edit_links
from tablewash.operators.rows import sort_rows
from tablewash.plans.cleaning import clean_layoffs
from tablewash.plans.outlets import _near_names
from tablewash.plans.reports import distinct_values
from tablewash.plans.reviewed import candidates
from tablewash.sources.layoffs import read_layoffs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_plan_has_no_python_or_cartesian_product(spark, sf_small):
    raw = read_layoffs(spark, sf_small)
    # The distinct reports are written first, so the cleaning has two plans.
    distinct = plan_text(drop_duplicate_rows(raw, collation=CI_AI_FOLDED))
    for plan in (distinct, plan_text(clean_layoffs(raw, collation=CI_AI_FOLDED))):
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan
    # Duplicate removal keeps one row of each group, without a window over all of its rows.
    assert "partial_min" in distinct


def test_filters_reach_the_parquet_scan(spark, sf_small):
    plan = plan_text(inspect.filter_null(spark, sf_small))
    assert "PushedFilters: [IsNull(total_laid_off)]" in plan
    plan = plan_text(inspect.project(spark, sf_small))
    assert "ReadSchema: struct<company:string,industry:string,total_laid_off:int,date:string>" in plan


def test_sorted_results_keep_their_order(spark):
    values = ["b", None, "\u00c1", "c", "a", "B", " z", None, "", "b"]
    df = spark.createDataFrame([(v, k) for k, v in enumerate(values)], "industry string, n int").repartition(5)
    assert [r.industry for r in sort_rows(df, "industry").collect()] == [
        None, None, "", " z", "a", "\u00c1", "B", "b", "b", "c"]
    assert [r.industry for r in distinct_values(df, "industry").collect()] == [None, "", " z", "a", "B", "c"]


def test_distinct_estimates_within_five_percent(spark, data_root):
    for folder in ("sf0.001", "odd"):
        d = os.path.join(data_root, folder)
        con = duckdb.connect()
        for r in estimates.approx_distinct_values(spark, d).collect():
            exact = con.execute(f"SELECT count(DISTINCT {r.column_name}) FROM '{d}/layoffs.parquet'").fetchone()[0]
            assert abs(r.approx_distinct - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_duplicate_share_within_ten_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    r = estimates.approx_duplicate_share(spark, d).collect()[0]
    n, distinct = duckdb.connect().execute(
        f"SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM '{d}/layoffs.parquet')) "
        f"FROM '{d}/layoffs.parquet'").fetchone()
    true = (n - distinct) / n
    assert r.n_rows == n
    assert abs(r.surplus_share - true) <= 0.1 * true


def test_quantiles_within_rank_error(spark, sf_small):
    values = sorted(r[0] for r in cleaning.cleaned_layoffs(spark, sf_small)
                    .filter("total_laid_off IS NOT NULL").select("total_laid_off").collect())
    n = len(values)
    for r in estimates.approx_laid_off_quantiles(spark, sf_small).collect():
        below = sum(v < r.value for v in values)
        at_or_below = sum(v <= r.value for v in values)
        assert below <= r.q * n + 0.01 * n and at_or_below >= r.q * n - 0.01 * n


def test_review_sample_size_and_repeatability(spark, data_root):
    d = os.path.join(data_root, "odd")
    n = read_layoffs(spark, d).count()
    a = estimates.sample_for_review(spark, d)
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    b = estimates.sample_for_review(spark, d).repartition(7)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_near_duplicate_pairs_against_all_pairs(spark):
    # Made-up rows: pairs that differ in one column (one by case only, which does not count).
    rows = [("Acme", "Oslo", 1), ("Acme", "Oslo", 2), ("acme", "Oslo", 3), ("Acme", "Bergen", 1),
            ("Bolt", None, 1), ("Bolt", None, 2), ("Bolt", "Lima", 1), (None, None, None)]
    df = spark.createDataFrame(rows, "company string, city string, n int")
    got = sorted((tuple(r) for r in near_duplicate_pairs(df).collect()), key=repr)
    folded = sorted((tuple(r) for r in near_duplicate_pairs(df, CI_AI_FOLDED).collect()), key=repr)
    assert folded == got

    def k(v):
        return v.lower() if isinstance(v, str) else v

    def sk(r):
        return tuple((0, "") if v is None else (1, v) for v in r)

    want = []
    for x, y in itertools.combinations(rows, 2):
        diff = [i for i in range(3) if k(x[i]) != k(y[i])]
        if len(diff) == 1:
            lo, hi = (x, y) if sk(x) < sk(y) else (y, x)
            i = diff[0]
            want.append(tuple(lo) + (["company", "city", "n"][i], None if hi[i] is None else str(hi[i])))
    assert got == sorted(want, key=repr)


def test_near_duplicates_fetch_rows_without_their_keys(spark):
    rows = spark.createDataFrame([("Ácme", "Oslo", 1), ("ACME", "Bergen", 1), ("Other", "Oslo", 2)], "company string, location string, n int")
    pairs = near_duplicate_pairs(rows, CI_AI_FOLDED)
    assert not re.search(r"FileScan parquet \[[^\]]*_k0", plan_text(pairs))
    assert [tuple(r) for r in pairs.collect()] == [("ACME", "Bergen", 1, "location", "Oslo")]


def test_name_links_and_components(spark):
    # Made-up names: a chain of single edits, a pair, and names too short to link.
    names = ["quenvalepay", "quenvalepax", "quenvalepaxx", "zosavohealth", "zosavohealthy", "abcdefg", "abcdefgh"]
    keys = spark.createDataFrame([(n,) for n in names], "name_key string")
    links = sorted(tuple(r) for r in one_edit_links(keys).collect())
    assert links == [("quenvalepax", "quenvalepaxx"), ("quenvalepax", "quenvalepay"),
                     ("zosavohealth", "zosavohealthy")]
    comps = {r.vertex: r.component for r in connected_components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert comps["quenvalepaxx"] == comps["quenvalepay"] == "quenvalepax"
    assert comps["zosavohealthy"] == "zosavohealth"


def sent_whole(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return "Broadcast" in plan or "SortMergeJoin" not in plan


def test_names_without_single_letters_are_shuffled(spark):
    """There are far more of them than names: sent whole to every task, they would fill the driver's memory."""
    links = one_edit_links(spark.sql("select * from values ('northwind'), ('northwinds') as t(name)"), "name")
    assert not sent_whole(links)
    assert [tuple(r) for r in links.collect()] == [("northwind", "northwinds")]


def test_parts_of_outlets_names_are_shuffled(spark):
    names = spark.sql("select * from values ('northwind'), ('northwinds') as t(name)")
    assert not sent_whole(_near_names(names.toDF("outlet_key"), names.toDF("company_key")))


def test_blocks_of_outlet_reports_are_shuffled(spark):
    reports = spark.sql("select * from values (1L, 'northwind', 5, 'Oslo', 10, 0.1D, 'Seed', 3), (2L, 'northwind', 6, 'Oslo', 10, 0.1D, 'Seed', 3)"
                        " as t(node, root, day, location, total_laid_off, percentage_laid_off, stage, funds_raised_millions)")
    pairs = candidates(reports)
    assert not sent_whole(pairs)
    assert [tuple(r) for r in pairs.collect()] == [(1, 2)]
