"""Sinks round-trip, CSV lines parse like a plain-Python parser, streams survive restarts."""

import os
import tempfile
import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from tablewash.jobs.exports import clean_layoff_exports
from tablewash.plans import batches as batch_plan
from tablewash.plans.cleaning import clean_layoffs
from tablewash.plans.exports import load_exports
from tablewash.sources import tables
from tablewash.sources.csv_lines import HEADER, classify_lines
from tablewash.sources.layoffs import RAW_SCHEMA, REPORT_NAMES, WORKING_SCHEMA, read_csv_lines, read_layoffs
from tablewash.streaming import batches as streams


def fresh(spark):
    return os.path.join(tempfile.mkdtemp(prefix="tablewash-test-"), uuid.uuid4().hex)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stage_copy_round_trip_and_refuses_overwrite(spark, sf_small):
    raw = read_layoffs(spark, sf_small)
    path = fresh(spark)
    staged = tables.stage_copy(raw, path)
    assert staged.schema == RAW_SCHEMA
    assert bag(staged) == bag(raw)
    with pytest.raises(Exception):
        tables.stage_copy(raw, path)
    assert bag(read_layoffs(spark, sf_small)) == bag(raw)


def test_typed_table_insert_and_reset(spark, sf_small):
    raw = read_layoffs(spark, sf_small)
    path = fresh(spark)
    loaded = tables.load_typed_table(raw, path, WORKING_SCHEMA)
    assert [f.name for f in loaded.schema] == [f.name for f in WORKING_SCHEMA]
    assert loaded.filter(F.col("row_num").isNotNull()).count() == 0
    assert loaded.count() == raw.count()
    # A listed subset of columns: the rest become NULL.
    two = raw.select("company", "country").limit(5)
    after = tables.insert_select(two, path, ["company", "country"])
    assert after.count() == raw.count() + 5
    assert after.filter(F.col("location").isNull() & F.col("company").isNotNull()).count() >= 5
    reset = tables.reset_stage(raw, path)
    assert bag(reset) == bag(raw)
    assert bag(tables.reset_stage(raw, path)) == bag(raw)


def parse_line_in_python(line):
    """A plain-Python statement of the export-line rules, for comparison."""
    if line.endswith("\r"):
        line = line[:-1]
    if line.startswith("﻿"):
        line = line[1:]
    if line == HEADER or line.strip(" ") == "":
        return "skipped", None
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return "bad", None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append(("q", "".join(buf)))
            j += 1
            if j < n and line[j] != ",":
                return "bad", None
            i = j
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(("u", line[i:j]))
            i = j
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append(("u", ""))
            break
    if len(fields) != 9:
        return "bad", None
    values = [None if (k == "u" and v in ("", "NULL")) else v for k, v in fields]
    for idx in (3, 8):
        v = values[idx]
        if v is not None:
            digits = v[1:] if v.startswith("-") else v
            if not digits.isdigit() or not digits.isascii() or not -2**31 <= int(v) < 2**31:
                return "bad", None
            values[idx] = int(v)
    return "good", tuple(values)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_export_lines_parse_like_python(spark, data_root, folder):
    lines = read_csv_lines(spark, os.path.join(data_root, folder))
    got = {(r.source_file, r.source_line): (r.status, tuple(r[c] for c in REPORT_NAMES) if r.status == "good"
                                            else None)
           for r in classify_lines(lines).collect()}
    want = {(r.file_name, r.line_no): parse_line_in_python(r.line) for r in lines.collect()}
    assert got == want
    statuses = {s for s, _ in want.values()}
    assert statuses == {"good", "bad", "skipped"}


def test_made_up_odd_lines(spark):
    # Made-up export lines covering quoting, NULLs and bad integers.
    lines = ['"A, Inc.",B,,NULL,"",d,s,"x ""y""",-7', '"open,B,C,1,2,d,s,c,5', '"a"b,B,C,1,2,d,s,c,5',
             "A,B,C,1,2,d,s,c", "A,B,C,1,2,d,s,c,5,6", "A,B,C,7O,2,d,s,c,5", "A,B,C,2147483648,2,d,s,c,5",
             "  ", "﻿" + HEADER + "\r", "A ,NULL, C ,12,0.1,d,s,c,5\r", ",,,,,,,,"]
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(lines)], "file_name string, line_no int, line string")
    got = [(r.status, tuple(r[c] for c in REPORT_NAMES) if r.status == "good" else None)
           for r in classify_lines(df).orderBy("source_line").collect()]
    assert got == [parse_line_in_python(v) for v in lines]


def test_load_exports_counts_every_line_once(spark, sf_small):
    lines = read_csv_lines(spark, sf_small)
    loaded = load_exports(lines, fresh(spark))
    counts = {r.status: r.n_lines for r in loaded.line_counts.collect()}
    assert sum(counts.values()) == lines.count()
    assert loaded.reports.count() == counts["good"]
    assert loaded.quarantine.count() == counts["bad"]
    assert loaded.quarantine.filter(F.col("reason").isNull()).count() == 0


def land(df, folder, n_files, which):
    """Write the rows whose hash falls in each of ``which`` as one landing file each."""
    parts = df.withColumn("_f", F.pmod(F.xxhash64(*df.columns), F.lit(n_files)))
    for i in which:
        parts.filter(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_streams_resume_without_double_counting(spark, sf_small):
    batches = spark.read.parquet(os.path.join(sf_small, "layoff_batches.parquet"))
    landing, work = fresh(spark), fresh(spark)

    def run():
        return streams.daily_counts(streams.file_stream(spark, os.path.join(landing, "part*"), batches.schema),
                                    work)

    land(batches, landing, 4, [0, 1])
    run()
    land(batches, landing, 4, [2, 3])
    resumed = bag(run())
    want = bag(batches.groupBy(batch_plan.utc_day(F.col("received_at")).alias("day"))
               .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("batch_id").alias("n_batches")))
    assert resumed == want
    assert bag(run()) == want


def test_stream_cleaning_matches_batch_cleaning(spark, sf_small):
    batches = spark.read.parquet(os.path.join(sf_small, "layoff_batches.parquet"))
    landing, work = fresh(spark), fresh(spark)
    land(batches, landing, 3, [0, 1, 2])
    src = streams.file_stream(spark, os.path.join(landing, "part*"), batches.schema)
    out = streams.clean_batches(src, work)
    assert bag(out) == bag(clean_layoffs(batches.select(*REPORT_NAMES)))
    # Running again over the same checkpoint processes nothing new and changes nothing.
    src = streams.file_stream(spark, os.path.join(landing, "part*"), batches.schema)
    assert bag(streams.clean_batches(src, work)) == bag(out)


def test_merge_is_idempotent_and_order_free(spark, sf_small, monkeypatch):
    monkeypatch.setattr(batch_plan, "ROWS_PER_BUCKET", 500)
    raw = read_layoffs(spark, sf_small)
    batches = spark.read.parquet(os.path.join(sf_small, "layoff_batches.parquet"))
    ids = sorted(r[0] for r in batches.select("batch_id").distinct().collect())
    state = fresh(spark)
    batch_plan.merge_batches(raw, batches, state, ids[:1])
    merged = batch_plan.merge_batches(raw, batches, state)
    again = batch_plan.merge_batches(raw, batches, state, ids)
    union = raw.unionByName(batches.select(*REPORT_NAMES))
    assert bag(merged) == bag(clean_layoffs(union))
    assert bag(again) == bag(merged)


def test_export_by_year_round_trip_and_rerun(spark, sf_small):
    from tablewash.plans import export
    cleaned = clean_layoffs(read_layoffs(spark, sf_small))
    location = fresh(spark)
    first = export.export_by_year(cleaned, location)
    second = export.export_by_year(cleaned, location)
    assert first != second
    back = export.read_export(spark, location)
    assert bag(back.drop("year")) == bag(cleaned)
    years = {r.year for r in back.select("year").distinct().collect()}
    assert None in years and len(years) > 2
    assert back.filter(F.col("date").isNull() != F.col("year").isNull()).count() == 0
    assert spark.read.parquet(first).count() == cleaned.count()


def test_merge_switches_bucket_scheme_when_keys_cannot_fold(spark, monkeypatch):
    from tablewash.sources.layoffs import RAW_SCHEMA
    # Made-up reports; 'ß' equals 'ss' ignoring case but does not fold to ASCII.
    first = [("Strasse Co", "Oslo", None, 5, None, "1/2/2023", "Seed", "Norway", 1),
             ("Acme", "Oslo", "Food", 7, None, "1/3/2023", "Seed", "Norway", 1)]
    later = [("STRASSE CO", "Oslo", "Retail", 6, None, "1/4/2023", "Seed", "Norway", 1),
             ("Straße Co", "Oslo", None, 5, None, "1/2/2023", "Seed", "Norway", 1)]
    last = [("acme", "Oslo", None, 9, "", "1/5/2023", "Seed", "Norway.", 1)]
    raw = spark.createDataFrame(first, RAW_SCHEMA)
    schema = "batch_id bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA)
    batches = spark.createDataFrame([(1, *r) for r in later] + [(2, *r) for r in last], schema)
    monkeypatch.setattr(batch_plan, "ROWS_PER_BUCKET", 1)
    state = fresh(spark)
    batch_plan.merge_batches(raw, batches, state, [])
    assert batch_plan.merged_version(spark, state)[1] == 2
    batch_plan.merge_batches(raw, batches, state, [1])
    assert batch_plan.merged_version(spark, state)[1] == 1
    merged = batch_plan.merge_batches(raw, batches, state, [2])
    union = raw.unionByName(batches.select(*REPORT_NAMES))
    assert bag(merged) == bag(clean_layoffs(union))


def test_streamed_export_lines_match_the_batch_load(spark, sf_small):
    lines = read_csv_lines(spark, sf_small)
    work = fresh(spark)
    src = streams.file_stream(spark, os.path.join(sf_small, "layoff_csv_lines[.]parquet"), lines.schema)
    good = streams.load_csv(src, work)
    classified = classify_lines(lines)
    assert bag(good) == bag(classified.filter("status = 'good'").select("source_file", "source_line",
                                                                        *REPORT_NAMES))
    bad = streams.quarantined_lines(spark, work)
    assert bag(bad) == bag(classified.filter("status = 'bad'").select("source_file", "source_line", "line",
                                                                      "reason"))


def test_random_lines_parse_like_python(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    # Made-up lines over an alphabet rich in separators, quotes and number pieces.
    pieces = st.sampled_from(["a", ",", '"', '""', " ", "1", "-", "NULL", "x y", "12", "\r", "﻿"])
    lines = st.lists(st.lists(pieces, max_size=24).map("".join), min_size=1, max_size=40)

    @settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
    @given(lines)
    def check(texts):
        # Nine-field lines are rare at random; add some by joining pieces with eight commas.
        texts = texts + [",".join(t.replace(",", "") for t in (texts * 9)[:9])]
        df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)],
                                   "file_name string, line_no int, line string")
        got = [(r.status, tuple(r[c] for c in REPORT_NAMES) if r.status == "good" else None)
               for r in classify_lines(df).orderBy("source_line").collect()]
        assert got == [parse_line_in_python(t) for t in texts]

    check()


def test_workspace_registers_a_folder_only_when_none_is_named():
    from tablewash.sources import workspace

    class Conf:
        def __init__(self, value):
            self.value = value

        def get(self, key, default=None):
            if key == "spark.sql.warehouse.dir":
                return "/shared/warehouse"
            return self.value if key == "spark.checkpoint.dir" and self.value else default

    class Context:
        def __init__(self):
            self.folder = None

        def getCheckpointDir(self):
            return self.folder

        def setCheckpointDir(self, path):
            self.folder = "file:" + path

    class Session:
        def __init__(self, value):
            self.conf, self.sparkContext = Conf(value), Context()

    named = Session("/shared/checkpoints")
    assert workspace.shared_dir(named) == "/shared/checkpoints"
    unnamed = Session(None)
    first = workspace.shared_dir(unnamed)
    assert first.startswith("file:/shared/warehouse/") and workspace.shared_dir(unnamed) == first
    assert workspace.run_dir(unnamed, "job") != workspace.run_dir(unnamed, "job")


def test_long_csv_lines_are_classified(spark):
    """Long made-up lines: a quoted field, an open quote, and nothing but commas."""
    lines = [f'{"x" * 9},"{"a" * 200_000}",,,,,,,', '"' + "a" * 200_000, "," * 50_000]
    rows = spark.createDataFrame([("f", k, line) for k, line in enumerate(lines)], "file_name string, line_no int, line string")
    found = {r.source_line: (r.status, r.reason) for r in classify_lines(rows).select("source_line", "status", "reason").collect()}
    assert found == {0: ("good", None), 1: ("bad", "unterminated_quote"), 2: ("bad", "field_count")}


def test_rows_delivered_later_under_a_merged_batch_are_kept(spark, sf_small):
    state_dir = fresh(spark)
    raw = spark.read.parquet(f"{sf_small}/layoffs.parquet").limit(20)
    batches = spark.read.parquet(f"{sf_small}/layoff_batches.parquet").limit(40).withColumn("batch_id", F.lit(1).cast("long"))
    batches = batches.withColumn("company", F.concat(F.lit("Later "), F.monotonically_increasing_id()))
    batch_plan.merge_batches(raw, batches.limit(1), state_dir, [1])
    assert batch_plan.merge_batches(raw, batches, state_dir, [1]).filter("company LIKE 'Later %'").count() > 1


def test_exports_are_parsed_and_cleaned(spark, tmp_path):
    # Companies and lines are made up for this test; the last two lines are bad on purpose.
    lines = [
        HEADER,
        'Acorn,Oslo,CryptoCurrency,12,0.1,3/6/2023,Seed,Norway.,5',
        'Acorn,Oslo,CryptoCurrency,12,0.1,3/6/2023,Seed,Norway.,5',
        'Acorn,Bergen,,,0.2,12/31/2022,Seed,Norway,',
        '"Birch, Inc",Rome,Retail,"7",,1/2/2024,,Italy,9',
        'Cedar,Rome,Retail,,,1/2/2024,,Italy,9',
        'Elm,Rome,Retail,1,,1/2/2024,,Italy',
        'not a report',
    ]
    spark.createDataFrame([("a.csv", k, line) for k, line in enumerate(lines, 1)],
                          "file_name string, line_no int, line string").write.parquet(f"{tmp_path}/layoff_csv_lines.parquet")
    found = {tuple(r) for r in clean_layoff_exports(spark, str(tmp_path)).select(*REPORT_NAMES).collect()}
    assert found == {
        ("Acorn", "Oslo", "Crypto", 12, "0.1", date(2023, 3, 6), "Seed", "Norway", 5),
        ("Acorn", "Bergen", "Crypto", None, "0.2", date(2022, 12, 31), "Seed", "Norway", None),
        ("Birch, Inc", "Rome", "Retail", 7, None, date(2024, 1, 2), None, "Italy", 9),
    }


def test_written_steps_leave_no_shuffle_files(spark, shuffle_files_left):
    from tablewash.sources.workspace import materialize

    rows = materialize(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count())
    assert not shuffle_files_left() and rows.count() == 10
