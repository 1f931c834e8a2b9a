"""The text operators with their production settings, each over the whole of its table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.fingerprints import fingerprint_with_edits, lexicon
from tablewash.llm.mixing import mix_sources
from tablewash.llm.nearvectors import link_near_vectors
from tablewash.llm.neighbours import nearest
from tablewash.llm.packing import pack
from tablewash.llm.quality import FactorisationMachine, fit_quality, score_quality
from tablewash.llm.repeats import remove_repeats
from tablewash.llm.sequences import read_documents, write_sequences
from tablewash.llm.similar import similar_groups
from tablewash.llm.tokencount import count_tokens
from tablewash.llm.urls import filter_urls
from tablewash.sources.workspace import run_dir

GOOD_ENOUGH = 0.7
#: Columns of documents that tell something about a text's quality besides the text.
QUALITY_METADATA = ("n_chars",)
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, told by their checksum; their labels are left for testing the scores."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def quality_model(documents: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """A quality model fitted on the labelled documents that aren't held out."""
    known = labels.filter(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("quality").alias("label"))
    rows = documents.select("doc_id", "text", *QUALITY_METADATA, F.xxhash64("text").alias("text_hash"))
    return fit_quality(rows.join(known, "doc_id"), QUALITY_METADATA)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    documents = _table(spark, folder, "documents")
    scores = score_quality(documents, quality_model(documents, _table(spark, folder, "labels")), QUALITY_METADATA)
    return scores.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return count_tokens(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return filter_urls(_table(spark, folder, "pages"), URL_RULES)


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as sequence files and returns what the files hold for each document."""
    return read_documents(write_sequences(
        _table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), 2, run_dir(spark, "sequences")))


def mix_documents(documents: DataFrame) -> DataFrame:
    """Mixes the sources; among the documents taken once more, each tenfold length adds 1 to the odds of a text."""
    odds = 1 + F.log10(1 + F.coalesce(F.length("text"), F.lit(0)))
    return mix_sources(documents.select("doc_id", "text", "source", odds.alias("odds")), chance="odds")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mix_documents(_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    documents = _table(spark, folder, "documents")
    return fingerprint_with_edits(documents, lexicon(documents))


def pack_documents(documents: DataFrame) -> DataFrame:
    return pack(documents, _tokenizer("word_bpe_49k.json"), 1)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    return pack_documents(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, by id."""
    vectors = _table(spark, folder, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0), 10)


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.98 or more, as groups of which the one with the smallest id is kept."""
    linked = link_near_vectors(_table(spark, folder, "embeddings"), 0.98)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(_table(spark, folder, "documents"), words=3, percent=90)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the strings of 100 bytes that also stand earlier."""
    return remove_repeats(_table(spark, folder, "documents")).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
