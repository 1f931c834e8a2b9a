"""A factorisation machine that scores how good a text is.

A text's features are its hashed words, binned statistics of its structure and
metadata columns.  The machine gives each feature a weight and a short vector,
and the score adds the products of all pairs of vectors.  As

    sum of pairs <v_i, v_j> x_i x_j  =  ((sum v_i x_i)^2 - sum (v_i x_i)^2) / 2

scoring takes time linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.bytetext import Rolling, mix, slices, text_bytes, words
from tablewash.sources.workspace import materialize

WORD_BITS = 16
FACTORS = 8
BINS = 32
LOWEST = -(1 << 63)
_UPPER, _DIGIT, _SYMBOL, _LINE = (np.isin(np.arange(256), list(kind)) for kind in (
    range(65, 91), range(48, 58), [*range(33, 39), *range(42, 44), 47, *range(60, 65), *range(91, 97), *range(123, 127)], [10]))


def _structure(data: np.ndarray, bounds: np.ndarray, starts, ends, rows, hashes) -> np.ndarray:
    """One row of counts, shares and lengths per text."""
    n = len(bounds) - 1
    size = np.maximum(np.diff(bounds), 1)

    def count(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[bounds[1:]] - total[bounds[:-1]]

    n_words = np.maximum(np.bincount(rows, minlength=n), 1)
    again = np.zeros(len(rows), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    repeats = np.bincount(rows, weights=again, minlength=n)
    single = np.bincount(rows, weights=ends - starts == 1, minlength=n)
    symbols, upper = count(_SYMBOL[data]), count(_UPPER[data])
    return np.column_stack([
        np.log2(n_words), np.log2(1 + repeats), np.log2(1 + symbols), np.log2(1 + upper), np.log2(1 + single),
        np.log2(1 + count(_DIGIT[data])), np.log2(1 + count(_LINE[data])),
        repeats / n_words * 24, np.minimum(symbols / n_words, 1) * 24, upper / size * 24, single / n_words * 24,
        size / n_words * 1.5])


def features(texts: pa.Array, metadata: list[pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, feature numbers and values, sorted by row; each row has all its structure features, empty texts too."""
    data, bounds = text_bytes(texts)
    n = len(texts)
    starts, ends, rows = words(data, bounds)
    hashes = Rolling(data).hash(starts, ends)
    packed = np.sort((rows.astype(np.uint64) << np.uint64(WORD_BITS)) | (hashes >> np.uint64(64 - WORD_BITS)))
    first = np.flatnonzero(np.r_[True, packed[1:] != packed[:-1]][:len(packed)])
    times = np.diff(np.append(first, len(packed)))
    word_rows = (packed[first] >> np.uint64(WORD_BITS)).astype(np.int64)
    value = np.sqrt(times)
    norm = np.sqrt(np.maximum(np.bincount(word_rows, weights=times, minlength=n), 1))
    stats = np.clip(_structure(data, bounds, starts, ends, rows, hashes), 0, BINS - 1).astype(np.int64)
    extra = [np.array([-1 if v is None else int(np.log2(1 + abs(v))) if isinstance(v, (int, float)) and np.isfinite(v)
                       else hash_text(str(v)) for v in column.to_pylist()], dtype=np.int64) % BINS for column in metadata]
    fixed = np.column_stack([stats, *extra]) + np.arange(stats.shape[1] + len(extra)) * BINS + (1 << WORD_BITS)
    all_rows = np.concatenate([word_rows, np.repeat(np.arange(n), fixed.shape[1])])
    numbers = np.concatenate([(packed[first] & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64), fixed.ravel()])
    values = np.concatenate([value / norm[word_rows], np.full(fixed.size, 0.5)]).astype(np.float32)
    order = np.argsort(all_rows, kind="stable")
    return all_rows[order], numbers[order], values[order]


def hash_text(text: str) -> int:
    return int(mix(np.frombuffer(text.encode().ljust(8, b"\0")[:8], dtype=np.uint64))[0] >> np.uint64(1))


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw(self, rows: np.ndarray, numbers: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the logistic function, and each row's sum of vectors; every row must have a feature."""
        starts = np.searchsorted(rows, np.arange(n))
        scaled = self.vectors[numbers] * values[:, None]
        sums = np.add.reduceat(scaled, starts, axis=0)
        squares = np.add.reduceat(np.einsum("ij,ij->i", scaled, scaled), starts)
        linear = np.add.reduceat(self.weights[numbers] * values, starts)
        return self.bias + linear + (np.einsum("ij,ij->i", sums, sums) - squares) / 2, sums

    def score(self, rows, numbers, values, n: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(rows, numbers, values, n)[0].astype(np.float64), -50, 50)))


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], n_features: int, epochs: int = 12,
          batch: int = 256, rate: float = 0.05, decay: float = 1e-5) -> FactorisationMachine:
    """Fits by gradient steps scaled per feature (Adagrad) on (feature numbers, values, label)."""
    draw = np.random.default_rng(11)
    machine = FactorisationMachine(0.0, np.zeros(n_features, np.float32),
                                   draw.normal(0, 0.02, (n_features, FACTORS)).astype(np.float32))
    if not examples:
        return machine
    labels = np.array([label for _, _, label in examples], dtype=np.float32)
    share = float(np.clip(labels.mean(), 0.01, 0.99))
    machine.bias = float(np.log(share / (1 - share)))
    seen = np.full((n_features, FACTORS + 1), 1e-3, dtype=np.float32)
    for _ in range(epochs):
        order = draw.permutation(len(examples))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            sizes = [len(examples[k][0]) for k in chosen]
            rows = np.repeat(np.arange(len(chosen)), sizes)
            numbers = np.concatenate([examples[k][0] for k in chosen])
            values = np.concatenate([examples[k][1] for k in chosen])
            raw, sums = machine.raw(rows, numbers, values, len(chosen))
            error = (1 / (1 + np.exp(-raw)) - labels[chosen]) / len(chosen)
            pull = (error[rows] * values)[:, None]
            slopes = np.hstack([pull, pull * (sums[rows] - machine.vectors[numbers] * values[:, None])])
            order_by = np.argsort(numbers, kind="stable")
            used, begins = np.unique(numbers[order_by], return_index=True)
            slopes = np.add.reduceat(slopes[order_by], begins, axis=0)
            slopes[:, 0] += decay * machine.weights[used]
            slopes[:, 1:] += decay * machine.vectors[used]
            seen[used] += slopes ** 2
            step = rate * slopes / np.sqrt(seen[used])
            machine.weights[used] -= step[:, 0]
            machine.vectors[used] -= step[:, 1:]
            machine.bias -= rate * float(error.sum())
    return machine


def fit_quality(labelled: DataFrame, metadata: tuple[str, ...] = (), most_rows: int = 12_000) -> FactorisationMachine:
    """Fits on at most ``most_rows`` rows of ``labelled`` (text, label 0 or 1, the metadata columns).

    With more rows, a sample is drawn by hashes, so the choice doesn't depend on
    the row order.  Equal rows are drawn together as one with a count, so many
    copies of a text, or many null texts, have the share of the sample that
    they have of all rows.  Rows without a label are left out.  Without any
    labelled row every text scores 0.5.  A column ``text_hash``, the xxhash64 of
    the text, lets rows be counted without their texts.
    """
    n_features = (1 << WORD_BITS) + BINS * (12 + len(metadata))
    known = labelled.filter(F.col("label").isin(0, 1)).select(
        "text", (F.col("text_hash") if "text_hash" in labelled.columns else F.xxhash64("text")).alias("text_hash"),
        *metadata, F.col("label").cast("int").alias("label"))
    # The hash of a null is that of nothing, so it is told by a flag.
    known = known.withColumn("key", F.xxhash64(*[part for c in ("text_hash", *metadata, "label") for part in (F.col(c), F.col(c).isNull())]))
    groups = materialize(known.groupBy("key").agg(F.count("*").alias("copies"), F.first("text_hash").alias("text_hash")), "labelled_rows")
    share = min(1.0, most_rows / max(1, groups.agg(F.sum("copies")).first()[0] or 0))
    # A group has its share of the sample, rounded up or down by chance.
    chance = F.pmod("key", F.lit(1 << 30)) / (1 << 30)
    drawn = groups.withColumn("times", F.floor(F.col("copies") * share + 1 - chance) if share < 1 else F.col("copies"))
    drawn = drawn.filter("times > 0").select("key", "times", "text_hash").orderBy("key").limit(most_rows)
    if share < 1:
        drawn = materialize(drawn, "drawn_rows")
        # As a plain filter this goes ahead of any join that adds the labels, so few texts are moved.
        wanted = ", ".join(f"{r.text_hash}L" if r.text_hash > LOWEST else f"{LOWEST + 1}L - 1L" for r in drawn.select("text_hash").distinct().collect())
        known = known.filter(F.expr(f"text_hash IN ({wanted or 'NULL'})"))
    chosen = known.join(F.broadcast(drawn.select("key", "times")), "key").groupBy("key", "times").agg(
        *[F.first(c).alias(c) for c in ("text", *metadata, "label")])

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows, numbers, values = features(part.column("text"), part.columns[3:-1])
                starts = np.searchsorted(rows, np.arange(1, len(part)))
                yield pa.RecordBatch.from_pydict({
                    "key": part.column("key"), "times": part.column("times"),
                    "numbers": [x.astype("<i4").tobytes() for x in np.split(numbers, starts)],
                    "shares": [x.astype("<f2").tobytes() for x in np.split(values, starts)], "label": part.column("label")})

    rows = chosen.mapInArrow(prepare, "key long, times long, numbers binary, shares binary, label int").toArrow().sort_by("key").to_pydict()
    examples = [example for a, b, c, times in zip(rows["numbers"], rows["shares"], rows["label"], rows["times"])
                for example in [(np.frombuffer(a, "<i4"), np.frombuffer(b, "<f2").astype(np.float32), c)] * times][:most_rows]
    return train(examples, n_features)


def score_quality(documents: DataFrame, machine: FactorisationMachine, metadata: tuple[str, ...] = (),
                  carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``row``, a struct of the ``carried`` columns, and ``score``, the probability that the text is good.

    Null texts count as empty ones, which are scored by their structure and
    metadata alone.  Columns that are neither named nor ``text`` aren't read,
    and carried ones may have any name; repeated rows score equally.
    """
    shared = documents.sparkSession.sparkContext.broadcast(machine)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A carried text is read where it stands, so that it isn't sent twice.
            text, *known = (batch.column("row").field(list(carried).index(c)) if c in carried else batch.column(c) for c in read)
            whole = pa.RecordBatch.from_arrays([batch.column("row"), text, *known], names=["row", "text", *metadata])
            for part in slices(whole):
                scores = shared.value.score(*features(part.column(1), part.columns[2:]), len(part))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], names=["row", "score"])

    read = ("text", *metadata)
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"), *[c for c in read if c not in carried])
    return rows.mapInArrow(judge, f"row {dict(rows.dtypes)['row']}, score double")
