"""The analysis table, the history of reports and the change list against their laws, on the given and the odd tables."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from oracle import assert_same, bag
from pyspark.sql import functions as F

from tablewash.jobs import cleaning, exports, history as jobs
from tablewash.plans import history
from tablewash.sources.layoffs import REPORT_NAMES, read_batches, read_layoffs, read_retractions, report_columns


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_analysis_table_matches_sql(spark, data_root, tmp_path, folder):
    source = os.path.join(data_root, folder)
    for name in os.listdir(source):
        os.symlink(os.path.join(source, name), tmp_path / name)
    pq.write_table(exports.load_layoff_csv(spark, source).toArrow(), tmp_path / "exported_reports.parquet")
    assert assert_same(jobs.refresh_analysis_table(spark, source), jobs.ANALYSIS_TABLE_SQL, str(tmp_path)) > 1000


def test_history_gives_the_reports_of_any_moment(spark, sf_small):
    table = jobs.report_history(spark, sf_small)
    raw, batches, gone = read_layoffs(spark, sf_small), read_batches(spark, sf_small), read_retractions(spark, sf_small)
    from tablewash.operators.duplicates import drop_duplicate_rows
    from tablewash.operators.rows import delete_matching
    for moment in (dt.datetime(2020, 1, 1), dt.datetime(2023, 5, 6), dt.datetime(2030, 1, 1)):
        received = raw.unionByName(report_columns(batches.filter(F.col("received_at") <= F.lit(moment))))
        left = delete_matching(received, gone.filter(F.col("retracted_at") <= F.lit(moment)), ["company", "location", "date", "total_laid_off"])
        counted = table.filter(history.counted_at(moment)).select(REPORT_NAMES)
        # Another spelling can stand for a report before all of its copies came.
        folded = [F.lower(F.translate(c, "éèáàíóúüöñçãâêôÉ", "eeaaiouuoncaaeoe")) if t == "string" else F.col(c) for c, t in counted.dtypes]
        assert counted.count() == drop_duplicate_rows(left).count()
        assert counted.select(folded).exceptAll(drop_duplicate_rows(left).select(folded)).count() < counted.count() / 50


def test_changes_lead_from_the_old_table_to_the_new_one(spark, sf_small):
    old = cleaning.clean_layoffs(spark, sf_small)
    changes = jobs.cleaned_table_changes(spark, sf_small)
    new = history.apply_changes(old, changes)
    assert changes.filter("change = 'removed'").count() > 0
    assert bag(history.table_changes(old, new).collect()) == bag(changes.collect())
    assert history.table_changes(new, history.apply_changes(old, changes)).isEmpty()
