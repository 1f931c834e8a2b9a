"""Finding, numbering and removing duplicate rows.

Rows are duplicates when they are equal on a key (all columns by default),
text compared under a collation and NULL equal to NULL.  Within a group, rows
are ordered by their values column by column in code-point order with NULL
first, so the result never depends on how the data is partitioned.

Scale: a single group of copies may hold a large share of a table, so no
operator here sends a whole group to one task.  Removing duplicates first
collapses the copies of very common rows, then shuffles the rows and compares
them in tasks of a bounded number of rows.
Numbering first collapses exact copies into (row, count) pairs with a hash
aggregate, numbers the few spellings of each group with a window, and then
re-expands the counts, splitting long runs into pieces spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.text import CI_AI, is_binary, key_columns, keyed, resolve_name

# Longest run of numbers one output row expands to in a single task.
EXPAND_PIECE = 1 << 16
# Rows are counted in so many groups by their hash, to find very common ones.
HASH_GROUPS = 1 << 14
# A row is very common if its hash group has a thousandth of all rows, and at least so many.
COMMON_ROWS = 10_000
# A task that removes duplicates gets about so many rows, fewer while there are less than MOST_SMALL_TASKS tasks.
ROWS_PER_TASK, LEAST_ROWS_PER_TASK, MOST_SMALL_TASKS = 1_000_000, 25_000, 200


def _q(c: str) -> str:
    return f"`{c}`"


def _keys(df: DataFrame, keys: Sequence[str] | None) -> list[str]:
    if keys is None:
        return list(df.columns)
    keys = [resolve_name(df, k) for k in keys]
    if not keys:
        raise ValueError("an empty key would send every row to one task")
    return keys


def _order(df: DataFrame, order_by: Sequence[str] | None) -> list[str]:
    first = [resolve_name(df, c) for c in (order_by or [])]
    return first + [c for c in df.columns if c not in first]


def _dealt_by_key(df: DataFrame, keys: Sequence[str], collation: str | None, copies: str) -> DataFrame:
    """The rows shuffled by the comparison keys of ``keys``, with exact copies of very common rows collapsed before.

    ``copies`` names a new column that tells how many rows each one stands for.

    Aggregating ahead of the shuffle would have each task hold the distinct rows
    of a whole file part.  The keys aren't moved, but computed again afterwards.
    """
    group = F.pmod(F.xxhash64(*[F.col(_q(c)) for c in df.columns]), F.lit(HASH_GROUPS))
    sizes = df.groupBy(group.alias("_group")).agg(F.count("*").alias("_n")).collect()
    rows = sum(r["_n"] for r in sizes)
    common = [r["_group"] for r in sizes if r["_n"] >= max(COMMON_ROWS, rows // 1000)]
    out = df.withColumn(copies, F.lit(1).cast("long"))
    if common:
        counted = df.filter(group.isin(common)).groupBy(*[F.col(_q(c)) for c in df.columns]).agg(F.count("*").alias(copies))
        out = out.filter(~group.isin(common)).unionByName(counted)
    tasks = max(1, rows // ROWS_PER_TASK, min(rows // LEAST_ROWS_PER_TASK, MOST_SMALL_TASKS))
    return out.repartition(tasks, *key_columns(df, keys, collation))


def drop_duplicate_rows(df: DataFrame, keys: Sequence[str] | None = None,
                        order_by: Sequence[str] | None = None,
                        collation: str | None = CI_AI) -> DataFrame:
    """Keep one row per group of rows equal on ``keys``.

    The survivor is the row with the smallest values in ``order_by`` and then
    all columns, by code point with NULL first; its values are unchanged.
    ``df`` is read twice, so rows that take long to compute are best written first.
    """
    keys = _keys(df, keys)
    cols = list(df.columns)
    if is_binary(collation) and keys == cols:
        return df.dropDuplicates()
    order = _order(df, order_by)
    kdf, knames = keyed(_dealt_by_key(df, keys, collation, "_dd_n"), keys, collation, prefix="_dd")
    best = F.min(F.struct(*[F.col(_q(c)) for c in order])).alias("_row")
    return kdf.groupBy(*knames).agg(best).select(*[F.col(f"_row.{_q(c)}").alias(c) for c in cols])


def expand_runs(df: DataFrame, start: str, count: str, first: int, out: str) -> DataFrame:
    """Turn each row carrying a run ``start .. start+count-1`` into one row per number >= first."""
    lo, hi = "_xr_lo", "_xr_hi"
    runs = (df.withColumn(lo, F.greatest(F.col(start), F.lit(first).cast("long")))
              .withColumn(hi, F.col(start) + F.col(count) - 1)
              .filter(F.col(hi) >= F.col(lo)))
    long_run = (F.col(hi) - F.col(lo)) >= EXPAND_PIECE
    parts = F.sequence(F.lit(0).cast("long"),
                       F.floor((F.col(hi) - F.col(lo)) / F.lit(EXPAND_PIECE)).cast("long"))
    spread = (runs.filter(long_run)
              .withColumn("_xr_p", F.explode(parts))
              .withColumn(lo, F.col(lo) + F.col("_xr_p") * EXPAND_PIECE)
              .withColumn(hi, F.least(F.col(hi), F.col(lo) + EXPAND_PIECE - 1))
              .drop("_xr_p"))
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = spread.repartition(partitions, lo, hi)
    runs = runs.filter(~long_run).unionByName(spread)
    return runs.withColumn(out, F.explode(F.sequence(F.col(lo), F.col(hi)))).drop(lo, hi)


def number_duplicates(df: DataFrame, keys: Sequence[str] | None = None,
                      order_by: Sequence[str] | None = None, name: str = "row_num",
                      collation: str | None = CI_AI, first: int = 1) -> DataFrame:
    """Number the rows 1..n within each group of rows equal on ``keys``.

    Rows are numbered in ascending order of ``order_by`` and then all columns,
    by code point with NULL first; identical rows are interchangeable.  With
    ``first=2`` only the surplus rows (numbers 2..n) are returned.
    """
    keys = _keys(df, keys)
    cols = list(df.columns)
    if name in cols:
        raise ValueError(f"column {name!r} already exists")
    order = _order(df, order_by)
    # Exact copies collapse map-side into one row with a count.
    copies = df.groupBy(*[F.col(_q(c)) for c in cols]).agg(F.count(F.lit(1)).alias("_nd_n"))
    kdf, knames = keyed(copies, keys, collation, prefix="_nd_k")
    # Each group now holds only its distinct spellings; number their runs.
    w = (Window.partitionBy(*knames)
         .orderBy(*[F.col(_q(c)).asc_nulls_first() for c in order])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    starts = kdf.withColumn("_nd_s", F.sum("_nd_n").over(w) - F.col("_nd_n") + 1).drop(*knames)
    numbered = expand_runs(starts, "_nd_s", "_nd_n", first, name)
    return numbered.select(*[F.col(_q(c)) for c in cols], F.col(name).cast("int").alias(name))


def find_duplicate_rows(df: DataFrame, keys: Sequence[str] | None = None,
                        order_by: Sequence[str] | None = None, name: str = "row_num",
                        collation: str | None = CI_AI) -> DataFrame:
    """The surplus rows: n-1 from each group of n, numbered 2..n."""
    return number_duplicates(df, keys, order_by, name, collation, first=2)


def find_key_duplicates(df: DataFrame, keys: Sequence[str], name: str = "row_num",
                        collation: str | None = CI_AI) -> DataFrame:
    """Surplus rows on a partial key, projected to the key: suspects, not proof."""
    keys = _keys(df, keys)
    return find_duplicate_rows(df.select(*[F.col(_q(k)) for k in keys]), None, None, name, collation)


def duplicate_counts(df: DataFrame, keys: Sequence[str] | None = None,
                     collation: str | None = CI_AI, min_rows: int = 1, min_surplus: int = 0) -> DataFrame:
    """Per group of rows equal on ``keys``: its rows (``n_rows``) and distinct rows.

    ``n_distinct`` counts the group's rows that are distinct on all columns under
    the same comparison.  Each key comes back as the code-point-smallest value
    found in the group.  Only groups with at least ``min_rows`` rows and
    ``min_surplus`` surplus rows are returned.

    The counts are two aggregations of fixed-width counters (hash aggregation
    with binary keys), the first in tasks of a bounded number of rows.  The
    spellings, which need a string minimum, are taken only for the groups that
    are returned, and from the different spellings of each.
    """
    keys = _keys(df, keys)
    cols = list(df.columns)
    full, fnames = keyed(_dealt_by_key(df, cols, collation, "_dc_c"), cols, collation, prefix="_dc_f")
    knames = [fnames[cols.index(k)] for k in keys]
    rows = full.groupBy(*fnames).agg(F.sum("_dc_c").alias("_dc_n"))
    groups = rows.groupBy(*knames).agg(F.sum("_dc_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    groups = groups.filter((F.col("n_rows") >= min_rows) & (F.col("n_rows") - F.col("n_distinct") >= min_surplus))
    wanted = groups.select(*[F.col(k).alias(f"_w{i}") for i, k in enumerate(knames)])
    spelled, snames = keyed(df.select(*[F.col(_q(k)) for k in keys]), keys, collation, prefix="_dc_s")
    in_group = None
    for i, k in enumerate(snames):
        c = spelled[k].eqNullSafe(wanted[f"_w{i}"])
        in_group = c if in_group is None else in_group & c
    # Hashing leaves few rows for the minimum, which sorts them.
    spelled = spelled.join(wanted, in_group, "left_semi").groupBy(*snames, *[F.col(_q(k)) for k in keys]).agg(F.count("*"))
    spellings = spelled.groupBy(*snames) \
        .agg(*[F.min(_q(k)).alias(f"_sp{i}") for i, k in enumerate(keys)])
    spellings = spellings.select(*[F.col(k).alias(f"_sk{i}") for i, k in enumerate(snames)],
                                 *[f"_sp{i}" for i in range(len(keys))])
    match = None
    for i, k in enumerate(knames):
        c = F.col(k).eqNullSafe(F.col(f"_sk{i}"))
        match = c if match is None else match & c
    return groups.join(spellings, match).select(*[F.col(f"_sp{i}").alias(k) for i, k in enumerate(keys)],
                                                 "n_rows", "n_distinct")
