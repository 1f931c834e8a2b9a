"""Fingerprints from a text's mid-frequency terms (I-Match), robust to edits.

Very frequent terms say little about a text and very rare ones change with any
edit, so a lexicon keeps terms within a band of document frequency.  A text's
distinct lexicon terms are sorted and hashed, not once but for many random
subsets of the lexicon: an edit changes only the subsets that hold one of its
terms, and the share of equal hashes tells how alike two texts are.  The
subsets keep an eighth of the lexicon, a sixteenth and so on, so that short and
long texts alike have some subsets with one or two of their terms.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.sources.workspace import materialize

#: The lexicon's terms lie in so many short lists, by the low bits of their hash, to be found quickly.
TERM_LISTS = 1 << 16
SUBSETS = 8
LEVELS = 8
KNOTS = 64
ROWS_A_RANGE = 1000
LOWEST = -(1 << 63)


def _terms(text: Column) -> Column:
    """64-bit hashes of a text's distinct lower-cased words, as spaces and line ends part them."""
    words = F.split(F.replace(F.lower(text), F.lit("\n"), F.lit(" ")), " ")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def lexicon(documents: DataFrame, rarest: float = 0.0005, commonest: float = 0.05) -> str:
    """The terms that a share of documents within the band has, as JSON: TERM_LISTS lists of term hashes.

    Every term is counted by itself.  A kept term is in at least ``rarest`` of
    the documents, so there are at most 1 / ``rarest`` times as many as an
    average text has distinct words, however many documents there are.
    """
    total = documents.count()
    counts = documents.select(F.explode(_terms(F.coalesce("text", F.lit("")))).alias("term")).groupBy("term").count()
    kept = counts.filter(F.col("count").between(max(2.0, rarest * total), max(2.0, commonest * total)))
    lists: list[list[int]] = [[] for _ in range(TERM_LISTS)]
    for row in kept.select("term").collect():
        lists[row["term"] % TERM_LISTS].append(row["term"])
    return json.dumps([sorted(terms) for terms in lists], separators=(",", ":"))


def fingerprint(text: Column, terms_kept: str) -> Column:
    """An array of short hashes, one per lexicon subset; null where the text has no term of the subset.

    A text without any lexicon term is hashed by all its words instead.
    """
    lists = F.from_json(F.lit(terms_kept), "array<array<bigint>>")

    def inside(term: Column) -> Column:
        return F.array_contains(F.get(lists, term.bitwiseAND(F.lit(TERM_LISTS - 1)).cast("int")), term)

    def chosen(terms: Column) -> Column:
        known = F.filter(terms, inside)
        return F.when(F.size(known) > 0, known).otherwise(terms)

    def of_levels(terms: Column) -> Column:
        return F.array(_short_hash(terms), *[
            _short_hash(F.filter(terms, lambda t: t.bitwiseAND(F.lit(SUBSETS * ((1 << level) - 1))) == 0)) for level in range(1, LEVELS)])

    def of_subsets(terms: Column) -> Column:
        return F.flatten(F.transform(F.array(*map(F.lit, range(SUBSETS))), lambda k: _let(
            F.filter(terms, lambda t: t.bitwiseAND(F.lit(SUBSETS - 1)) == k), of_levels)))

    return _let(F.sort_array(_let(_terms(text), chosen)), of_subsets)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once for each row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _short_hash(terms: Column) -> Column:
    return _let(terms, lambda own: F.when(F.size(own) > 0, F.lpad(F.hex(F.pmod(F.xxhash64(own), F.lit(1 << 16))), 4, "0")))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets of which either text has a term; 1 for two texts without words."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x))
    either = F.size(F.filter(F.zip_with(a, b, lambda x, y: F.coalesce(x, y)), lambda x: x.isNotNull()))
    return F.when(either > 0, same / either).otherwise(F.lit(1.0))


def as_text(hashes: Column) -> Column:
    return F.array_join(hashes, "", "----")


def with_next(documents: DataFrame, shown: list[Column]) -> DataFrame:
    """Adds ``next``, a struct of ``shown`` of the next document by descending ``doc_id``; the first follows the last.

    Documents are dealt into ranges of ids; the first row of a range gets the
    last of the range below as a guest.  Rows with equal ids follow each other
    by the hash of their texts, and null ids come after all others.
    """
    key = F.coalesce(F.col("doc_id"), F.lit(LOWEST))
    ids = documents.select(key.alias("key"))
    summary = ids.agg(F.percentile_approx("key", [k / KNOTS for k in range(KNOTS + 1)], 10_000).alias("knots"),
                      F.count("*").alias("n")).first()
    knots = sorted({*(summary["knots"] or [0])})
    parts = 1 + summary["n"] // (ROWS_A_RANGE * len(knots))
    segment = reduce(lambda other, k: F.when(F.col("key") >= knots[k], k).otherwise(other), range(1, len(knots)), F.lit(0)) \
        if len(knots) < 3 else F.greatest(F.size(F.filter(F.array(*map(F.lit, knots)), lambda x: F.col("key") >= x)) - 1, F.lit(0))
    lows = F.array(*[F.lit(float(k)) for k in knots])
    widths = F.array(*[F.lit(float(b - a)) for a, b in zip(knots, [*knots[1:], knots[-1] + 1])])
    share = (F.col("key").cast("double") - F.get(lows, F.col("segment"))) / F.get(widths, F.col("segment"))
    place = F.col("segment") * parts + F.least(F.greatest(F.floor(share * parts), F.lit(0)), F.lit(parts - 1))

    def ranged(rows: DataFrame) -> DataFrame:
        return rows.withColumn("segment", segment).withColumn("range", place.cast("long")).drop("segment")

    tops = materialize(ranged(ids).groupBy("range").agg(F.max("key").alias("top")), "range_tops")
    down, around = Window.orderBy("range"), Window.orderBy(F.col("range").desc())
    guests = tops.select(F.coalesce(F.lag("top").over(down), F.first("top").over(around)).alias("key"),
                         F.col("range").alias("guest_range"))
    keyed = documents.withColumn("key", key)
    rows = ranged(keyed).withColumn("guest", F.lit(False)).unionByName(
        keyed.join(materialize(guests, "range_guests"), "key").withColumnRenamed("guest_range", "range").withColumn("guest", F.lit(True)))
    order = Window.partitionBy("range").orderBy(F.col("guest").desc(), "key", F.xxhash64("text"))
    return (rows.withColumn("next", F.lag(F.struct(*shown)).over(order)).filter(~F.col("guest"))
            .drop("key", "range", "guest"))


def fingerprint_with_edits(documents: DataFrame, terms_kept: str) -> DataFrame:
    """Each text's fingerprint beside that of an edited copy, to show how well fingerprints survive edits.

    In the copy, the second half of the text is replaced by the beginning of
    the next document.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and the likeness of the text's
    fingerprint to the copy's (``near_edited``) and the next document's
    (``near_next``).  Null texts count as empty; equal texts have equal
    fingerprints, so repeated rows do too.  Other columns aren't read, and an
    empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    printed = texts.withColumn("hashes", fingerprint(F.col("text"), terms_kept))
    rows = with_next(printed, [F.col("text"), F.col("hashes")])
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), length - half), F.substring(F.col("next.text"), F.lit(1), half))
    rows = rows.select("doc_id", length.cast("long").alias("n_chars"), "hashes", F.col("next.hashes").alias("next_hashes"),
                       edited.alias("edited"))
    rows = rows.select("*", fingerprint(F.col("edited"), terms_kept).alias("edited_hashes"))
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("hashes")).alias("fingerprint"), as_text(F.col("edited_hashes")).alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"))
