"""Missing values: one kind of blank, and filling from peer rows.

Filling a column from other rows with the same key is a self-join update in
SQL.  Here it is an aggregate and a join: the donors are reduced to one value
per key with a partial (map-side) aggregation, and only the rows that need a
value are joined to them.  Rows that already have a value never move, and a
hot key cannot pile all its rows into one task: the donor side has one row per
key and is written first, so Spark broadcasts it when its measured size allows,
and otherwise splits a hot key's recipients across tasks.  (Adaptive execution
splits a skewed join only if both of its sides come straight from a shuffle,
which an aggregate on the join key doesn't.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.text import CI_AI, keyed, resolve_name
from tablewash.sources.workspace import materialize


def _q(c: str) -> str:
    return f"`{c}`"


def blank_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Turn values of exactly ``''`` into NULL; spaces and tabs are values."""
    names = {resolve_name(df, c) for c in cols}
    return df.select(*[F.nullif(F.col(_q(c)), F.lit("")).alias(c) if c in names else F.col(_q(c))
                       for c in df.columns])


def _keys_present(df: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(_q(k)).isNotNull()
    return cond


def peer_values(df: DataFrame, col: str, keys: Sequence[str],
                collation: str | None = CI_AI) -> DataFrame:
    """One row per key: the code-point-smallest non-NULL ``col`` among its rows.

    Rows with a NULL key neither give nor receive.  Key columns are named
    ``_pv0 ..`` (collated) and the value ``_pv_value``.
    """
    donors = df.filter(_keys_present(df, keys) & F.col(_q(col)).isNotNull())
    kdf, knames = keyed(donors, keys, collation, prefix="_pv")
    return kdf.groupBy(*knames).agg(F.min(_q(col)).alias("_pv_value"))


def fill_from_peers(df: DataFrame, col: str, keys: Sequence[str],
                    collation: str | None = CI_AI, donors: DataFrame | None = None) -> DataFrame:
    """Fill NULLs in ``col`` from another row with an equal (non-NULL) key.

    A NULL takes the code-point-smallest non-NULL value among all rows whose
    key equals its own under the collation.  The row count and every non-NULL
    value stay; rows with no donor keep NULL.  ``donors`` may supply a wider set
    of donor rows than ``df`` itself (same columns).
    """
    col = resolve_name(df, col)
    keys = [resolve_name(df, k) for k in keys]
    if not keys:
        raise ValueError("fill_from_peers needs at least one key column")
    values = materialize(peer_values(donors if donors is not None else df, col, keys, collation), "peer_values")
    needs = _keys_present(df, keys) & F.col(_q(col)).isNull()
    keep = df.filter(~F.coalesce(needs, F.lit(False)))
    gaps, gnames = keyed(df.filter(needs), keys, collation, prefix="_pv")
    filled = gaps.join(values, on=gnames, how="left").select(*[
        F.coalesce(F.col(_q(c)), F.col("_pv_value")).alias(c) if c == col else F.col(_q(c))
        for c in df.columns])
    return keep.unionByName(filled)


def fill_candidates(df: DataFrame, col: str, keys: Sequence[str],
                    collation: str | None = CI_AI) -> DataFrame:
    """For review before filling: each row lacking ``col`` beside each value it could take.

    Recipients are rows whose ``col`` is NULL or ``''``.  For each recipient the
    output lists every distinct (donor key spelling, donor value) among the rows
    with an equal non-NULL key and a non-NULL value (``''`` included), with
    ``n_donor_rows``, the number of donor rows behind that pair.  Listing
    distinct donor values instead of donor rows keeps the output linear in the
    table: a company with many rows does not square its row count.
    """
    col = resolve_name(df, col)
    keys = [resolve_name(df, k) for k in keys]
    donors = df.filter(_keys_present(df, keys) & F.col(_q(col)).isNotNull())
    donors = donors.groupBy(*[F.col(_q(k)) for k in keys], F.col(_q(col))).agg(
        F.count(F.lit(1)).alias("n_donor_rows"))
    donors, dnames = keyed(donors, keys, collation, prefix="_fc")
    donors = donors.select(*dnames, *[F.col(_q(k)).alias(f"donor_{k}") for k in keys],
                           F.col(_q(col)).alias(f"donor_{col}"), "n_donor_rows")
    recipients = df.filter(_keys_present(df, keys) & (F.col(_q(col)).isNull() | (F.col(_q(col)) == "")))
    recipients, rnames = keyed(recipients, keys, collation, prefix="_fc")
    return recipients.join(donors, on=rnames, how="inner").drop(*rnames)
