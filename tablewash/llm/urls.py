"""Decides which URLs to keep: by rules where one fits, else by the URL's characters.

Two character models are counted, one over the URLs that rules allow and one
over those that rules block.  Each is a Markov model of variable order: the
probability of a character after its context mixes the counts of the longest
context with those of ever shorter ones, more the oftener a context was seen
(Witten-Bell smoothing).  A URL's score is the difference of its two
log-likelihoods per character, and the threshold is set on the scores of the
URLs that rules decide.  The counts are a table with a row for each string of
``ORDER`` + 1 characters, so the models grow with the URLs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.llm.bytetext import slices, text_bytes
from tablewash.sources.workspace import materialize

ORDER = 5
#: Bits for each character of a gram: a byte's value plus 1.
BITS = 9
SCORE_BINS = 400
SCORE_RANGE = 4.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path; both empty for a null or a URL without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*+", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*+", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; nulls where none does.

    A rule is (verdict, host with path).  It fits the host itself and its
    subdomains, if the URL's path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        own_host, _, own_path = text.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith("/" + own_path if "/" in text else "")
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def _grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each character with the ORDER before it as one number, the oldest in the highest bits; 0 stands before a text."""
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    grams = np.zeros(len(data), dtype=np.int64)
    for back in range(ORDER, -1, -1):
        grams = grams << BITS | np.where(place >= back, np.roll(data, back).astype(np.int64) + 1, 0)
    return grams


def _blocks(pages: DataFrame) -> DataFrame:
    """Packs the rows of ``pages`` by the thousands: ``block``, a number, and ``packed``, the rows."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "url"):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(part)
                yield pa.RecordBatch.from_pydict({"packed": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    return materialize(pages.mapInArrow(pack, "packed binary").withColumn("block", F.monotonically_increasing_id()), "url_blocks")


def _unpack(packed: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed.as_buffer()).read_next_batch()


def _count(blocks: DataFrame) -> DataFrame:
    """How often each block's URLs have each gram: those that rules ``allow``, and those that they ``deny``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch.column("block").to_pylist(), batch.column("packed")):
                part = _unpack(packed)
                data, bounds = text_bytes(part.column("url"))
                grams, place = np.unique(_grams(data, bounds), return_inverse=True)
                times = [np.bincount(place, np.repeat(pc.fill_null(pc.equal(part.column("verdict"), verdict), False).to_numpy(zero_copy_only=False),
                                                      np.diff(bounds)), len(grams)).astype(np.int64) for verdict in ("allow", "block")]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), block)), pa.array(grams), *map(pa.array, times)],
                                                 names=["block", "gram", "allow", "deny"])

    return blocks.mapInArrow(count, "block long, gram long, allow long, deny long")


def log_ratios(counts: DataFrame) -> DataFrame:
    """For each ``gram`` of ``counts``, ``ratio``: its last character's log-probability if allowed less that if denied.

    Each context length adds its counts to the probabilities that the next
    shorter one gave.  At most 257 characters follow a context, so no group is large.
    """
    chances = None
    for length in range(ORDER + 1):
        own = counts.groupBy(F.col("gram").bitwiseAND(F.lit((1 << BITS * (length + 1)) - 1)).alias("gram")).agg(
            F.sum("allow").alias("allow"), F.sum("deny").alias("deny"))
        context = Window.partitionBy(F.shiftright("gram", BITS))
        own = own.select("*", F.col("gram").bitwiseAND(F.lit((1 << BITS * length) - 1)).alias("shorter"), *[
            total.alias(f"{name}_{v}") for v in ("allow", "deny") for name, total in (
                ("seen", F.sum(v).over(context)),
                ("kinds", F.greatest(F.count(F.when(F.col(v) > 0, 1)).over(context), F.lit(1))))])
        if chances is None:
            own = own.select("*", F.lit(1 / 256).alias("before_allow"), F.lit(1 / 256).alias("before_deny"))
        else:
            own = own.join(chances, "shorter")
        chances = own.select(F.col("gram").alias("shorter"), *[
            ((F.col(v) + F.col(f"kinds_{v}") * F.col(f"before_{v}")) / (F.col(f"seen_{v}") + F.col(f"kinds_{v}"))).alias(f"before_{v}")
            for v in ("allow", "deny")])
    return chances.select(F.col("shorter").alias("gram"), (F.log("before_allow") - F.log("before_deny")).alias("ratio"))


def score_urls(pages: DataFrame) -> DataFrame:
    """Adds ``score``, the mean log-ratio of the URL's characters under the two models; 0 for an empty URL.

    The models are counted over the rows of ``pages`` (url, verdict and others)
    whose verdict is allow or block.  URLs meet the models' table block by
    block, so a gram that all URLs have is looked up once for thousands of them.
    """
    blocks = _blocks(pages)
    counts = materialize(_count(blocks).groupBy("gram").agg(F.sum("allow").alias("allow"), F.sum("deny").alias("deny")), "url_grams")
    known = _count(blocks).select("block", "gram").join(log_ratios(counts), "gram").groupBy("block").agg(
        F.collect_list("gram").alias("grams"), F.collect_list("ratio").alias("ratios"))
    names = pages.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, grams, ratios in zip(*(batch.column(c) for c in ("packed", "grams", "ratios"))):
                part = _unpack(packed)
                data, bounds = text_bytes(part.column("url"))
                sizes, total = np.diff(bounds), np.zeros(len(part))
                if grams.is_valid:
                    known, ratios = grams.values.to_numpy(), ratios.values.to_numpy()
                    order = np.argsort(known)
                    found = ratios[order[np.searchsorted(known, _grams(data, bounds), sorter=order)]]
                    total = np.bincount(np.repeat(np.arange(len(part)), sizes), found, len(part))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(total / np.maximum(sizes, 1))], names=[*names, "score"])

    return materialize(blocks.join(known, "block", "left").mapInArrow(
        score, ", ".join([f"`{n}` {t}" for n, t in pages.dtypes] + ["score double"])), "url_scores")


def calibrate(scored: DataFrame) -> float:
    """The threshold at which as large a share of blocked as of allowed URLs is judged wrongly; the middle one of equally good ones."""
    step = F.floor((F.least(F.greatest("score", F.lit(-SCORE_RANGE)), F.lit(SCORE_RANGE)) + SCORE_RANGE)
                   / (2 * SCORE_RANGE) * (SCORE_BINS - 1)).cast("int")
    counts = np.zeros((2, SCORE_BINS))
    for row in scored.groupBy("verdict", step.alias("bin")).count().collect():
        counts[int(row["verdict"] == "allow"), row["bin"]] += row["count"]
    if not counts.sum(axis=1).all():
        return 0.0
    lost = np.cumsum(counts[1]) / counts[1].sum()
    let_in = 1 - np.cumsum(counts[0]) / counts[0].sum()
    gap = np.abs(lost - let_in)
    return float((np.flatnonzero(gap == gap.min()).mean() + 1) / (SCORE_BINS - 1) * 2 * SCORE_RANGE - SCORE_RANGE)


def held_out_scores(ruled: DataFrame) -> DataFrame:
    """``verdict`` and ``score`` of the rows with a verdict, each scored by models counted over the other half of the URLs.

    A URL's own characters would raise its score, which no URL without a rule can count on.
    """
    known = ruled.filter(F.col("verdict").isNotNull()).select("url", F.col("verdict").alias("ruled"), F.pmod(F.xxhash64("url"), F.lit(2)).alias("half"))
    halves = [score_urls(known.withColumn("verdict", F.when(F.col("half") != half, F.col("ruled")))).filter(F.col("half") == half)
              for half in (0, 1)]
    return halves[0].unionByName(halves[1]).select(F.col("ruled").alias("verdict"), "score")


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for every row of ``pages``.

    The verdict is the longest fitting rule's.  Where none fits, ``rule`` is
    null and the URL is allowed if its score reaches the threshold.  A URL
    without a host, null ones included, leads nowhere and is blocked.  Repeated
    rows are judged alike, and if the rules decide no URL, or all in one way,
    the threshold is 0; an empty table gives an empty result.  Only ``page_id`` and ``url`` are read.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = split.select("*", rule.alias("rule"), verdict.alias("verdict"))
    scored = score_urls(ruled)
    threshold = calibrate(held_out_scores(ruled))
    own = F.when((F.col("host") != "") & (F.col("score") >= threshold), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), "score")
