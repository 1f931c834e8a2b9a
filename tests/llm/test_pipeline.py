"""Every stage of the corpus pipeline on odd rows, and with columns named like its own."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewash.llm.packing import _stretches, _with_place

CLASHES = ["key", "size", "taken", "text_hash", "row", "copy", "kept", "left", "component_id", "score", "place"]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: a passage that two share, copies, odd characters, null and empty texts and ids."""
    passage = "ein Satz, der in zwei Texten wörtlich gleich steht und länger als hundert Bytes ist, damit er auffällt: äöü �"
    rows = [(1, f"first � {passage} end"), (2, f"second é{passage}ß end"), (3, "a � that nobody repeats"), (4, None), (5, ""), (None, "no id"),
            *[(k, f"{k} " * 200) for k in range(6, 20)], (6, "6 " * 200)]
    table = spark.createDataFrame([(k, t, "en", f"s{(k or 0) % 3}", len(t or "")) for k, t in rows],
                                  "doc_id long, text string, lang string, source string, n_chars int")
    return table.select("*", *[F.concat(F.lit(f"{c} of "), F.coalesce(F.col("doc_id"), F.lit(0))).alias(c) for c in CLASHES])


@pytest.mark.parametrize("stage", ["quality", "near_duplicates", "repeated_passages", "source_mix", "packing"])
def test_stages_keep_all_columns(spark, docs, sf_small, stage, tokenizer_dir):
    for table in (docs, docs.limit(0)):
        left = STAGES[stage](spark, table, sf_small)
        found = left.collect()
        assert bool(found) == bool(table.head(1)) or stage == "quality"
        if stage != "packing":
            assert left.dtypes == docs.dtypes
            assert all(r[c] == f"{c} of {r.doc_id or 0}" for r in found for c in CLASHES)
            assert stage == "quality" or all(r.n_chars == len(r.text or "") for r in found)


def test_only_broken_characters_go_with_a_cut(spark, docs, sf_small):
    texts = {r.doc_id: r.text for r in STAGES["repeated_passages"](spark, docs, sf_small).collect()}
    assert texts[3] == "a � that nobody repeats" and texts[1].startswith("first � ein Satz")
    assert texts[2] == "second éß end" and texts[4] == ""


def test_many_copies_are_dealt_to_several_stretches(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "the same text").otherwise(F.sha2(F.col("id").cast("string"), 256)).alias("text"))
    sizes = [r["count"] for r in _with_place(rows, _stretches(rows, 10)).groupBy("stretch").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 600
