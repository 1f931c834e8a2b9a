"""Mixes sources to target weights with a Pareto sample of fixed size from each.

A source's target over its size says how often each of its documents should
come.  The whole part is certain.  For the rest, documents are ranked by their
random odds divided by the odds of being included, and taken in that order
until the source's words are used up (Pareto order sampling).  Documents can
have unequal chances, and the sample's size doesn't vary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.sources.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
RANK_BINS = 1 << 12


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_copies: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for a table (source, source_size) with one row per source.

    The sources, by code point and null last, take the weights in turn.  All
    sizes together are shared out by weight, but no source gets more than
    ``most_copies`` times its size; what it can't take goes to the others by
    their weights.  So there is one level at which every target is
    min(most_copies * size, level * weight), found by going through the
    sources in the order in which a rising level fills them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    limit = (F.col("source_size") * F.lit(float(most_copies)))
    weighed = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", limit)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighed.withColumn("level", left / open_weight)
    fits = F.col("level") * F.col("weight") <= F.col("limit")
    level = F.max(F.when(fits, F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.least(F.col("limit"), level * F.col("weight")).alias("target"))


def _uniform(seed: int, *columns: str) -> Column:
    """A number strictly between 0 and 1 that depends only on the row's values."""
    return (F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3,
                chance: str | None = None, seed: int = 17) -> DataFrame:
    """For every document its ``size`` in words, ``source_size``, ``target`` and ``taken``, the words the mix takes.

    ``text_hash`` tells different texts with one ``doc_id`` apart.

    ``taken`` counts repeats: a document taken twice counts double.  The one
    document at which a source reaches its target gives only its first words,
    so each source's sum of ``taken`` is its target rounded to a whole word, as
    far as documents of one word or more allow.  ``chance`` may name a column of
    positive numbers, the relative odds that a document is among those taken
    once more; without it all documents of a source are alike.

    Null and empty texts have size 0 and are never taken.  A null source is a
    source of its own.  Repeated rows are separate documents that share their
    random number, so ties are broken by ``doc_id`` and then by text, and
    equal rows are interchangeable.  The same input gives the same mix.  Only
    the named columns are read, and an empty table gives an empty result.
    """
    favour = F.coalesce(F.col(chance).cast("double"), F.lit(1.0)) if chance else F.lit(1.0)
    sized = materialize(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", favour.alias("favour"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("print")), "document_sizes")
    targets = materialize(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies), "source_targets")

    def of_source(rows: DataFrame, table: DataFrame) -> DataFrame:
        table = table.withColumnRenamed("source", "_source")
        return rows.join(table, rows["source"].eqNullSafe(table["_source"]), "left").drop("_source")

    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = _uniform(seed, "doc_id", "print")
    included = F.col("share") * F.col("favour") / (1 - F.col("share") + F.col("share") * F.col("favour"))
    ranked = (of_source(sized, targets)
              .withColumn("whole", F.floor(copies + 1e-12))
              .withColumn("share", F.greatest(copies - F.col("whole"), F.lit(1e-12)))
              .withColumn("rest", F.round("target").cast("long") - F.col("whole") * F.col("source_size"))
              .withColumn("odds", draw / (1 - draw) * (1 - included) / included))
    # odds / (1 + odds) lies between 0 and 1; the bin in which a source reaches its target is the only one to be sorted.
    ranked = ranked.withColumn("even", F.col("odds") * F.col("share") / (1 - F.col("share") + F.col("odds") * F.col("share")))
    ranked = ranked.withColumn("bin", F.least(F.floor(F.col("even") * RANK_BINS), F.lit(RANK_BINS - 1)))
    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"), F.first("rest").alias("rest"))
    so_far = Window.partitionBy("source").orderBy("bin")
    bins = bins.withColumn("before", F.sum("bin_size").over(so_far) - F.col("bin_size"))
    last = materialize(bins.filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("bin_size") >= F.col("rest")))
                       .select("source", F.col("bin").alias("last_bin"), "before"), "last_bins")
    placed = of_source(ranked, last)
    certain = F.col("whole") * F.col("size")
    shown = ["doc_id", "source", "size", "source_size", "target", F.col("print").alias("text_hash")]
    below = placed.filter(F.coalesce(F.col("bin") != F.col("last_bin"), F.lit(True)))
    once_more = F.when(F.col("bin") < F.col("last_bin"), F.col("size")).otherwise(0)
    order = Window.partitionBy("source").orderBy("even", "doc_id", "print")
    at_edge = placed.filter(F.col("bin") == F.col("last_bin")).withColumn(
        "room", F.col("rest") - F.col("before") - (F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")))
    return below.select(*shown, (certain + once_more).alias("taken")).unionByName(
        at_edge.select(*shown, (certain + F.least(F.greatest("room", F.lit(0)), "size")).alias("taken")))
