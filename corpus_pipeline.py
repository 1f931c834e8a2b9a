"""Turns the raw documents into packed training sequences, stage by stage.

Each stage gets the documents that the stage before it left, as a table with
the columns of ``documents``, and the folder with the other tables.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewash.llm.jobs import GOOD_ENOUGH, QUALITY_METADATA, mix_documents, pack_documents, quality_model
from tablewash.llm.quality import score_quality
from tablewash.llm.repeats import remove_repeats
from tablewash.llm.similar import similar_groups
from tablewash.sources.workspace import materialize


def whole_row(docs: DataFrame) -> Column:
    """All columns of a row as ``row``, so that a stage's own columns can't clash with any of them."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def with_text(rows: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The documents in ``row`` with another text, and ``n_chars`` to match."""
    known = rows.schema["row"].dataType
    changed = {"text": text, "n_chars": F.length(text).cast(known["n_chars"].dataType)}
    return rows.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out the documents that the quality model rejects; null and empty texts are judged as empty ones."""
    model = quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model, QUALITY_METADATA, carried=tuple(docs.columns)).filter(F.col("score") >= GOOD_ENOUGH).select("row.*")


def drop_equal_rows(docs: DataFrame) -> DataFrame:
    """One ``row`` for each id and text, with ``key``, a number that tells the rows left apart."""
    # The hash of a null is that of nothing, so a null id is told by a flag.
    key = F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text").alias("key")
    keyed = docs.select(key, whole_row(docs))
    again = materialize(keyed.groupBy("key").count().filter("count > 1").select("key"), "equal_rows")
    if again.isEmpty():
        return keyed
    one = keyed.join(again, "key").groupBy("key", "row.doc_id", "row.text").agg(F.min("row").alias("row"))
    return keyed.join(again, "key", "left_anti").unionByName(one.select("key", "row"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Rows with equal ids and texts are one document.  Of different texts with one
    id, the hash decides; a document without an id stays only if none of its
    group has one.  Null and empty texts are near copies of nothing.
    """
    rows = drop_equal_rows(docs)
    groups = similar_groups(rows.select(F.col("key").alias("doc_id"), "row.text"), words=5, percent=80)
    placed = groups.select(F.col("doc_id").alias("key"), "component_id").join(rows.select("key", "row.doc_id"), "key")
    first = placed.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first"))
    return rows.join(first.select("first.key"), "key", "left_semi").select("row.*").select(docs.columns)


@F.pandas_udf(StringType())
def whole_characters(kept: pd.Series) -> pd.Series:
    """Text from UTF-8 without the parts of characters that were cut in two."""
    return kept.map(lambda data: bytes(data).decode("utf-8", "ignore"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 100 bytes or more that an earlier document has; a character cut in two goes whole.

    A null text becomes an empty one, and texts without such a passage stay as they are.
    """
    cut = remove_repeats(docs.select("doc_id", "text", whole_row(docs.drop("text")).alias("others")))
    text = materialize(cut.select(F.col("row.others").alias("row"), whole_characters("kept").alias("left")), "cut_texts")
    return with_text(text, F.col("left"), docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources have their shares; the last one taken may be cut short.

    Null and empty texts are never taken.
    """
    mixed = mix_documents(docs).filter(F.col("taken") > 0).select("doc_id", "text_hash", "size", "taken").distinct()
    rows = docs.select(whole_row(docs)).join(mixed, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash")))
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")) - 1)))
    left = F.col("taken") - F.col("copy") * F.col("size")
    words = F.split("row.text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    # White space before the first word is a part of its own.
    ahead = F.when(F.col("row.text").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    short = F.array_join(F.slice(words, F.lit(1), (left + ahead).cast("int")), "")
    return with_text(rows, F.when(left < F.col("size"), short).otherwise(F.col("row.text")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the mix into token sequences; a null text is an empty one."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; what each one leaves is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
