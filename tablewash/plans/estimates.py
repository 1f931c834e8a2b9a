"""Cheap estimates for sizing the cleaning work, and review samples.

Distinct counts and quantiles use Spark's mergeable sketches (HyperLogLog++,
and the summary behind ``percentile_approx``), so each partition builds a
small sketch and only sketches are shuffled.  The duplicate share compares the
row count with such an estimate of the distinct rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard error of the distinct counts (HyperLogLog++; 2^13 registers).
DISTINCT_RSD = 0.015
# Distinct rows are estimated in so many slices of their fingerprints, each with a sketch of 2^14 registers;
# the errors of the slices largely cancel, which leaves about 0.1% of the distinct rows.
DISTINCT_SLICES = 64
SLICE_SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct_values(df: DataFrame, cols: Sequence[str] | None = None,
                           rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per column, an estimate of its distinct non-NULL values (compared by code point)."""
    cols = list(cols or df.columns)
    est = df.agg(*[F.approx_count_distinct(F.col(f"`{c}`"), rsd).alias(f"_d{i}") for i, c in enumerate(cols)])
    return est.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("double").alias("approx_distinct"))
        for i, c in enumerate(cols)])).alias("r")).select("r.*")


def row_fingerprint(df: DataFrame) -> Column:
    """A 64-bit hash of a whole row in which NULL and each value hash apart."""
    parts = []
    for c in df.columns:
        parts += [F.col(f"`{c}`"), F.col(f"`{c}`").isNull()]
    return F.xxhash64(*parts)


def approx_duplicate_share(df: DataFrame) -> DataFrame:
    """The exact row count and an estimate of the share of surplus exact copies.

    Copies share a fingerprint, so the rows beyond the estimated number of
    distinct fingerprints are surplus.  One scan builds the sketches, and only
    they are shuffled, spread over the slices.  An empty table has a share of 0.
    """
    fp = df.select(row_fingerprint(df).alias("_fp"))
    slices = fp.groupBy(F.pmod("_fp", F.lit(DISTINCT_SLICES)).alias("_slice")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("_fp", F.lit(SLICE_SKETCH_BITS))).alias("_distinct"))
    total = slices.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("n_rows"), F.sum("_distinct").alias("_distinct"))
    share = F.when(F.col("n_rows") > 0, F.greatest(F.lit(0.0), 1 - F.col("_distinct") / F.col("n_rows"))).otherwise(F.lit(0.0))
    return total.select(F.col("n_rows").cast("bigint").alias("n_rows"), share.cast("double").alias("surplus_share"))


def approx_quantiles(df: DataFrame, col: str, qs: Sequence[float] = (0.5, 0.9, 0.99),
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of a numeric column over its non-NULL values."""
    c = F.col(f"`{col}`")
    est = df.filter(c.isNotNull()).agg(F.percentile_approx(c, list(qs), accuracy).alias("_v"))
    return est.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                             F.col("_v").alias("value"))).alias("r")) \
        .select(F.col("r.q").alias("q"), F.col("r.value").cast(df.schema[col].dataType).alias("value"))


def sample_rows(df: DataFrame, fraction: float, seed: int, row_id: Sequence[Column]) -> DataFrame:
    """Keep each row with probability ``fraction``, independently, by a seeded hash of its id.

    ``row_id`` must tell every row apart, copies included (for a Parquet table,
    its file path and row index).  The draw depends only on the seed and the id,
    so the same rows come back however the data is partitioned.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), *row_id), F.lit(scale))
    return df.filter(draw < F.lit(int(round(fraction * scale))))
