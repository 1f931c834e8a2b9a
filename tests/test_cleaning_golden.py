"""The cleaning job on small hand-built rows, including odd ones.

The rows are made up for the test; company and city names are invented.
"""

import datetime as dt

from tablewash.plans.cleaning import clean_layoffs, clean_layoffs_trimmed
from tablewash.sources.layoffs import RAW_SCHEMA

RAW = [
    ("Acme", "Oslo", "Food", 70, "0.18", "11/1/2022", "Series B", "Norway", 377),
    ("Acme", "Oslo", "Food", 70, "0.06", "11/1/2022", "Series B", "Norway", 479),
    ("Bolt", "Austin", "Retail", None, "0.25", "9/14/2021", "Seed", "United States", None),
    ("Bolt", "Austin", "Retail", None, "0.25", "9/14/2021", "Seed", "United States", None),
    ("Bolt", "Austin", "Retail", None, "0.25", "9/14/2021", "Seed", "United States", None),
    ("Café", "Paris", "Food", 10, None, "03/06/2023", "Seed", "France", 5),
    ("cafe", "Paris", "Food", 10, None, "03/06/2023", "Seed", "France", 5),
    ("Drift", "Austin", "Travel", None, None, "5/5/2020", "Post-IPO", "United States", 640),
    ("drift", "Austin", "", 30, None, "3/3/2023", "Post-IPO", "United States.", 640),
    ("Ember", "Reno", None, None, "0.15", "1/18/2023", "Post-IPO", "United States", 94),
    ("Flux", "Lisbon", "Crypto Currency", 5, "0.1", "6/2/2022", "Seed", "Portugal", 1),
    ("Flux", "Lisbon", "cryptocurrency", 5, "0.1", "6/2/2022", "Seed", "Portugal..", 1),
    ("Gale", "Pune", "Media", 8, None, None, "Seed", "India", None),
    ("Gale", "Pune", "Finance", 9, None, "7/1/2022", "Seed", "India", None),
    ("Gale", "Pune", None, 0, None, "8/1/2022", "Seed", "India", None),
    (None, "Lima", "Legal", 3, None, "1/2/2023", "Seed", "Peru", 2),
    (None, "Lima", None, 4, None, "1/3/2023", "Seed", "Peru", 2),
    (" Ember", "Reno", " ", None, "", "2/1/2023", "Seed", "U.S.", 1),
]


def d(s):
    return dt.date.fromisoformat(s) if s else None


EXPECTED = [
    ("Acme", "Oslo", "Food", 70, "0.18", d("2022-11-01"), "Series B", "Norway", 377),
    ("Acme", "Oslo", "Food", 70, "0.06", d("2022-11-01"), "Series B", "Norway", 479),
    ("Bolt", "Austin", "Retail", None, "0.25", d("2021-09-14"), "Seed", "United States", None),
    ("Café", "Paris", "Food", 10, None, d("2023-03-06"), "Seed", "France", 5),
    ("drift", "Austin", "Travel", 30, None, d("2023-03-03"), "Post-IPO", "United States", 640),
    ("Ember", "Reno", None, None, "0.15", d("2023-01-18"), "Post-IPO", "United States", 94),
    ("Flux", "Lisbon", "Crypto", 5, "0.1", d("2022-06-02"), "Seed", "Portugal", 1),
    ("Flux", "Lisbon", "Crypto", 5, "0.1", d("2022-06-02"), "Seed", "Portugal", 1),
    ("Gale", "Pune", "Media", 8, None, None, "Seed", "India", None),
    ("Gale", "Pune", "Finance", 9, None, d("2022-07-01"), "Seed", "India", None),
    ("Gale", "Pune", "Finance", 0, None, d("2022-08-01"), "Seed", "India", None),
    (None, "Lima", "Legal", 3, None, d("2023-01-02"), "Seed", "Peru", 2),
    (None, "Lima", None, 4, None, d("2023-01-03"), "Seed", "Peru", 2),
    (" Ember", "Reno", " ", None, "", d("2023-02-01"), "Seed", "U.S", 1),
]


def _bag(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_clean_layoffs_golden(spark):
    raw = spark.createDataFrame(RAW, RAW_SCHEMA)
    out = clean_layoffs(raw)
    assert [f.name for f in out.schema.fields] == [f.name for f in RAW_SCHEMA.fields]
    assert out.schema["date"].dataType.simpleString() == "date"
    assert _bag(out.collect()) == _bag(EXPECTED)


def test_clean_is_partition_independent(spark):
    raw = spark.createDataFrame(RAW, RAW_SCHEMA)
    one = _bag(clean_layoffs(raw.repartition(1)).collect())
    many = _bag(clean_layoffs(raw.repartition(7)).collect())
    assert one == many


def test_golden_rows_match_the_sql_statements(spark, tmp_path):
    import duckdb

    from tablewash.jobs.cleaning import CLEANED_REPORTS_SQL, CLEANED_REPORTS_TRIMMED_SQL
    raw = spark.createDataFrame(RAW, RAW_SCHEMA)
    path = str(tmp_path / "layoffs.parquet")
    raw.coalesce(1).write.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW layoffs AS SELECT * FROM read_parquet('{path}/*.parquet')")
    for plan, sql in ((clean_layoffs, CLEANED_REPORTS_SQL), (clean_layoffs_trimmed, CLEANED_REPORTS_TRIMMED_SQL)):
        assert _bag(plan(raw).collect()) == _bag(con.execute(sql).fetchall())


def test_trimming_lets_a_padded_name_give_and_take(spark):
    raw = spark.createDataFrame(RAW, RAW_SCHEMA)
    ember = sorted((r.industry, r.date) for r in clean_layoffs_trimmed(raw).collect() if r.company == "Ember")
    # ' Ember' becomes 'Ember': its ' ' industry now fills the other Ember report.
    assert ember == [(" ", d("2023-01-18")), (" ", d("2023-02-01"))]
