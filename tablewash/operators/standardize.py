"""Standardising values: spellings, suffixes, spaces and dates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.dates import parse_date_strict, parse_date_text
from tablewash.functions.text import (
    CI_AI, equals_any, keyed, resolve_name, starts_with, strip_spaces, strip_trailing,
)


def _q(c: str) -> str:
    return f"`{c}`"


def _replace(df: DataFrame, col: str, new: Column) -> DataFrame:
    name = resolve_name(df, col)
    return df.select(*[new.alias(c) if c == name else F.col(_q(c)) for c in df.columns])


def standardize_values(df: DataFrame, col: str, variants: Sequence[str] | Mapping[str, str],
                       canonical: str | None = None, collation: str | None = CI_AI) -> DataFrame:
    """Map listed spellings to one value each.

    Either ``variants`` is a list mapped to ``canonical``, or a mapping from
    variant to canonical value.  Matching uses the collation; NULL stays NULL.
    """
    c = F.col(_q(resolve_name(df, col)))
    if isinstance(variants, Mapping):
        by_target: dict[str, list[str]] = {}
        for v, t in variants.items():
            by_target.setdefault(t, []).append(v)
    else:
        if canonical is None:
            raise ValueError("a list of variants needs a canonical value")
        by_target = {canonical: list(variants)}
    new = None
    for target, vs in by_target.items():
        cond = equals_any(c, vs, collation)
        new = F.when(cond, F.lit(target)) if new is None else new.when(cond, F.lit(target))
    return _replace(df, col, new.otherwise(c) if new is not None else c)


def standardize_by_prefix(df: DataFrame, col: str, prefix: str, value: str,
                          collation: str | None = CI_AI) -> DataFrame:
    """Map every value that starts with ``prefix`` (under the collation) to ``value``."""
    c = F.col(_q(resolve_name(df, col)))
    return _replace(df, col, F.when(starts_with(c, prefix, collation), F.lit(value)).otherwise(c))


def standardize_with_aliases(df: DataFrame, col: str, aliases: DataFrame, alias_col: str,
                             target_col: str, collation: str | None = CI_AI,
                             strip_suffix: str | None = None) -> DataFrame:
    """Map values through an alias table, joined on the collated alias.

    If aliases that match one value name different targets, the code-point
    smallest wins.  With ``strip_suffix``, trailing repeats of it are removed
    from the value first and from every alias before matching.  Unmatched values
    stay (after stripping).  The alias table is reduced to one row per collated
    alias before the join, so the join never multiplies rows; Spark broadcasts
    it when its measured size allows.
    """
    name = resolve_name(df, col)
    value = F.col(_q(name))
    alias = F.col(_q(alias_col))
    if strip_suffix:
        value = strip_trailing(value, strip_suffix)
        alias = strip_trailing(alias, strip_suffix)
        df = _replace(df, name, value)
    table = aliases.select(alias.alias("_al_alias"), F.col(_q(target_col)).alias("_al_target"))
    table, tnames = keyed(table, ["_al_alias"], collation, prefix="_al_k")
    table = table.groupBy(*tnames).agg(F.min("_al_target").alias("_al_target"))
    left, lnames = keyed(df, [name], collation, prefix="_al_k")
    joined = left.join(table, on=lnames, how="left")
    return joined.select(*[F.coalesce(F.col("_al_target"), F.col(_q(c))).alias(c) if c == name
                           else F.col(_q(c)) for c in df.columns])


def trim_trailing(df: DataFrame, col: str, suffix: str, cond: Column | None = None) -> DataFrame:
    """Strip every trailing repeat of ``suffix`` (as a whole string) from ``col``."""
    c = F.col(_q(resolve_name(df, col)))
    new = strip_trailing(c, suffix)
    if cond is not None:
        new = F.when(F.coalesce(cond, F.lit(False)), new).otherwise(c)
    return _replace(df, col, new)


def trim_spaces(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip leading and trailing U+0020 spaces; tabs and inner spaces stay."""
    names = {resolve_name(df, c) for c in cols}
    return df.select(*[strip_spaces(F.col(_q(c))).alias(c) if c in names else F.col(_q(c))
                       for c in df.columns])


def parse_date(df: DataFrame, col: str, pattern: str = "M/d/yyyy", strict: bool = True) -> DataFrame:
    """Parse text dates into a DATE column in place.

    Text that does not fit ``pattern`` exactly, or names no real day, raises in
    strict mode and becomes NULL otherwise.  NULL stays NULL.
    """
    c = F.col(_q(resolve_name(df, col)))
    return _replace(df, col, parse_date_strict(c, pattern) if strict else parse_date_text(c, pattern))


def parse_date_guarded(df: DataFrame, col: str, pattern: str = "M/d/yyyy") -> DataFrame:
    """Rewrite only the values that parse under ``pattern`` as ISO text; keep the rest.

    Never fails; ISO text is left as it is, so applying it again changes nothing.
    """
    c = F.col(_q(resolve_name(df, col)))
    return _replace(df, col, F.coalesce(F.date_format(parse_date_text(c, pattern), "yyyy-MM-dd"), c))
