"""Row filters, updates and deletes, with SQL's three-valued logic.

A filter keeps rows whose predicate is true.  A delete removes rows whose
predicate is true and keeps those where it is false *or unknown*, as SQL's
``DELETE`` does.  Text predicates compare under a collation (ignoring case and
accents by default).  Binary predicates such as ``IS NULL`` and ``>=`` reach
the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.text import (
    CI_AI, equals_any, keyed, order_collation, resolve_name, starts_with, string_columns, text_key,
)

_OPS = {
    "=": lambda c, v: c == v, "==": lambda c, v: c == v, "!=": lambda c, v: c != v,
    "<>": lambda c, v: c != v, "<": lambda c, v: c < v, "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v, ">=": lambda c, v: c >= v,
}


def _c(df: DataFrame, col: str) -> Column:
    return F.col(f"`{resolve_name(df, col)}`")


def filter_equals(df: DataFrame, col: str, value, collation: str | None = CI_AI) -> DataFrame:
    """Rows whose ``col`` equals ``value``; text ignores case and accents, spaces count."""
    name = resolve_name(df, col)
    c = text_key(_c(df, name), collation) if name in string_columns(df) else _c(df, name)
    return df.filter(c == F.lit(value))


def filter_compare(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Rows where ``col op value`` is true; NULL compares unknown and is left out."""
    if op not in _OPS:
        raise ValueError(f"unsupported comparison {op!r}")
    return df.filter(_OPS[op](_c(df, col), F.lit(value)))


def filter_in(df: DataFrame, col: str, values: Sequence[str], collation: str | None = CI_AI) -> DataFrame:
    """Rows whose ``col`` equals one of ``values`` under the collation."""
    return df.filter(equals_any(_c(df, col), values, collation))


def filter_prefix(df: DataFrame, col: str, prefix: str, collation: str | None = CI_AI) -> DataFrame:
    """Rows whose ``col`` starts with ``prefix`` under the collation."""
    return df.filter(starts_with(_c(df, col), prefix, collation))


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """SQL ``LIKE`` over the whole value, letters ignoring case.

    ``_`` is one character and ``%`` any run.  Spark's ``LIKE`` cannot run under
    an accent-blind collation, so accents still count here.
    """
    return df.filter(_c(df, col).ilike(pattern))


def filter_null(df: DataFrame, col: str, negate: bool = False) -> DataFrame:
    """Rows where ``col IS NULL`` (or ``IS NOT NULL`` with ``negate``)."""
    c = _c(df, col)
    return df.filter(c.isNotNull() if negate else c.isNull())


def missing(c: Column) -> Column:
    """NULL or exactly ``''``; a space is a value."""
    return c.isNull() | (c == F.lit(""))


def filter_missing(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL or exactly empty."""
    return df.filter(missing(_c(df, col)))


def all_null(df: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & _c(df, c).isNull()
    return cond


def filter_all_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is NULL ('' and 0 are values)."""
    return df.filter(all_null(df, cols))


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is false or unknown stay."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def drop_all_null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Delete rows in which every listed measure is NULL (NaN and '' are values)."""
    return delete_where(df, all_null(df, cols))


def update_where(df: DataFrame, col: str, value, cond: Column | None = None) -> DataFrame:
    """Set ``col`` to ``value`` (literal or expression) where ``cond`` is true, else keep it.

    Without ``cond`` every row is updated.  The column keeps its type and position.
    """
    name = resolve_name(df, col)
    dtype = df.schema[name].dataType
    new = value if isinstance(value, Column) else F.lit(value)
    if cond is not None:
        new = F.when(F.coalesce(cond, F.lit(False)), new).otherwise(F.col(f"`{name}`"))
    return df.select(*[new.cast(dtype).alias(x) if x == name else F.col(f"`{x}`") for x in df.columns])


def sort_rows(df: DataFrame, *cols: str | int, collation: str | None = CI_AI) -> DataFrame:
    """Sort ascending by column names or 1-based positions, NULLs first.

    Text sorts by the collation, with code-point order breaking ties.
    """
    order = []
    strings = string_columns(df)
    for c in cols:
        name = df.columns[c - 1] if isinstance(c, int) else resolve_name(df, c)
        col = F.col(f"`{name}`")
        if name in strings:
            order.append(text_key(col, order_collation(collation)).asc_nulls_first())
        order.append(col.asc_nulls_first())
    # Rows that tie are spread over tasks by their hash, so one common value does not fill a single task.
    order.append(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    return df.orderBy(*order)


def delete_matching(df: DataFrame, other: DataFrame, cols: Sequence[str],
                    collation: str | None = CI_AI) -> DataFrame:
    """Delete rows whose ``cols`` tuple appears in ``other`` (SQL tuple ``IN``).

    Text compares under the collation.  A NULL on either side never matches;
    every copy of a matched row goes; repeated rows in ``other`` act once.
    """
    names = [resolve_name(df, c) for c in cols]
    left, lk = keyed(df, names, collation, prefix="_dm_l")
    other_names = [resolve_name(other, c) for c in cols]
    right, rk = keyed(other.select(*[F.col(f"`{c}`") for c in other_names]), other_names,
                      collation, prefix="_dm_r")
    # Keys must match types on both sides (e.g. int against bigint).
    right = right.select(*[F.col(r).cast(left.schema[lname].dataType).alias(r)
                           for r, lname in zip(rk, lk)])
    right = right.dropna()
    cond = None
    for lname, rname in zip(lk, rk):
        c = left[lname] == right[rname]
        cond = c if cond is None else cond & c
    return left.join(right, cond, "left_anti").select(*[f"`{c}`" for c in df.columns])
