"""The matcher learned from reviewed pairs: quality on companies it hasn't seen, and odd input."""

import os

from pyspark.sql import functions as F
from tablewash.plans import reviewed
from tablewash.plans.reviewed import company_root, match_reviewed
from tablewash.sources.workspace import materialize


def test_without_reviews_only_equal_reports_are_merged(spark, sf_small):
    reports = spark.read.parquet(f"{sf_small}/outlet_reports.parquet").limit(20)
    twins = reports.withColumn("report_id", reports.report_id + 1_000_000).unionByName(reports)
    reviews = spark.createDataFrame([], "report_id long, other_report_id long, same_event boolean")
    events, quality = match_reviewed(twins, reviews)
    assert {r.n_reports % 2 for r in events.collect()} == {0}
    assert quality.first().n_reviewed == 0
    assert match_reviewed(reports.limit(0), reviews)[0].collect() == []


def test_company_roots(spark):
    names = ["Acme Labs, Inc.", "ACME-LABS Group", "Acmé Labs", "Global Co", None, "?!"]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select(company_root(F.col("name")).alias("root"))
    assert [r.root for r in rows.collect()] == ["acmelabs", "acmelabs", "acmelabs", "globalco", None, ""]



def test_no_table_of_reports_is_sent_whole_to_every_task(spark, sf_small, monkeypatch):
    written = {}

    def note_plan(df, label):
        written[label] = df._jdf.queryExecution().sparkPlan().toString()
        return materialize(df, label)

    monkeypatch.setattr(reviewed, "materialize", note_plan)
    events, quality = match_reviewed(*(spark.read.parquet(f"{sf_small}/{name}.parquet") for name in ("outlet_reports", "report_reviews")))
    written |= {"result": events._jdf.queryExecution().sparkPlan().toString(), "quality": quality._jdf.queryExecution().sparkPlan().toString()}
    assert "SortMergeJoin" in written["event_links"]
    assert [label for label, plan in written.items() if "BroadcastHashJoin" in plan] == []
