"""Text comparison and text-rewriting expressions.

Cleaning compares text the way the source database did: ignoring case and
accents (Unicode primary strength), with leading and trailing spaces counting.
Spark expresses that with the ``UNICODE_CI_AI`` collation.  The collation is
applied only to comparison keys, so outputs keep their original spelling and
stay plain ``StringType``.  Callers that want byte-for-byte comparison pass
``collation=BINARY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

CI_AI = "UNICODE_CI_AI"
BINARY = "UTF8_BINARY"
# UNICODE_CI_AI computed as a plain binary key (see ``resolve_collation``).
CI_AI_FOLDED = "UNICODE_CI_AI:folded"

# Printable ASCII only: for such text, equality ignoring case and accents is lower() equality.
_PLAIN = r"^[ -~]*\z"
# Latin letters with a diacritic and the base letter each one folds to.
_ACCENTED = "ÀÁÂÃÄÅàáâãäåÇçÈÉÊËèéêëÌÍÎÏìíîïÑñÒÓÔÕÖòóôõöÙÚÛÜùúûüÝýÿ"
_BASE = "AAAAAAaaaaaaCcEEEEeeeeIIIIiiiiNnOOOOOoooooUUUUuuuuYyy"


def is_binary(collation: str | None) -> bool:
    return collation is None or collation.upper() == BINARY


def _fold(c: Column) -> Column:
    """Drop combining marks and map accented Latin letters to their base letter."""
    return F.translate(F.regexp_replace(c, r"\p{M}+", ""), _ACCENTED, _BASE)


def _is_plain(text: str) -> bool:
    return all(" " <= ch <= "~" for ch in text)


def text_key(col: Column | str, collation: str | None = CI_AI) -> Column:
    """The comparison key of a string column under ``collation``."""
    c = F.col(col) if isinstance(col, str) else col
    if is_binary(collation):
        return c
    if collation == CI_AI_FOLDED:
        # Folding leaves pure-ASCII text unchanged, so ASCII values skip it.
        return F.when(F.length(c) == F.octet_length(c), F.lower(c)).otherwise(F.lower(_fold(c)))
    return F.collate(c, collation)


def order_collation(collation: str | None) -> str | None:
    """The collation to sort by: folded keys compare like the collation but do not sort like it."""
    return CI_AI if collation == CI_AI_FOLDED else collation


def _unsure(c: Column) -> Column:
    folded = _fold(c)
    verified = folded.rlike(_PLAIN) & (F.collate(c, CI_AI) == F.collate(folded, CI_AI))
    return c.isNotNull() & ~c.rlike(_PLAIN) & ~verified


def resolve_collation(df: DataFrame, cols: Sequence[str] | None = None,
                      collation: str | None = CI_AI) -> str | None:
    """Choose how to compute ``UNICODE_CI_AI`` keys for ``cols`` of ``df``.

    Comparing under the ICU collation costs a collator call per comparison.
    When every value of the text columns is printable ASCII, or folds (marks
    dropped, accented Latin letters to their base letter) to printable ASCII
    that the collation itself confirms equal to the value, lower-cased folded
    text is an exact binary key: two values are equal under the collation
    exactly when their keys are equal, and grouping and joining by it hash
    instead of sorting by the collator.  Checking this is one scan that calls
    the collator only for non-ASCII values.  Any other value keeps the
    collation.
    """
    if collation != CI_AI:
        return collation
    strings = string_columns(df)
    names = [c for c in (cols if cols is not None else df.columns) if c in strings]
    if not names:
        return CI_AI_FOLDED
    cond = None
    for n in names:
        u = _unsure(F.col(f"`{n}`"))
        cond = u if cond is None else cond | u
    return CI_AI_FOLDED if df.filter(cond).limit(1).count() == 0 else collation


def string_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}


def resolve_name(df: DataFrame, name: str) -> str:
    """The table's own spelling of ``name``; column names compare ignoring case."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise ValueError(f"unknown column {name!r}; table has {df.columns}")


def key_columns(df: DataFrame, cols: Sequence[str], collation: str | None = CI_AI) -> list[Column]:
    """Comparison keys for ``cols``: strings collated, other types as they are."""
    strings = string_columns(df)
    return [text_key(c, collation) if c in strings else F.col(c) for c in cols]


def keyed(df: DataFrame, cols: Sequence[str], collation: str | None = CI_AI,
          prefix: str = "_k") -> tuple[DataFrame, list[str]]:
    """Add the comparison keys of ``cols`` as helper columns; return their names."""
    names = [f"{prefix}{i}" for i in range(len(cols))]
    exprs = key_columns(df, cols, collation)
    return df.select("*", *[e.alias(n) for e, n in zip(exprs, names)]), names


def regex_literal(text: str) -> str:
    """Quote ``text`` for a Java regular expression (alphanumerics stay bare)."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in text)


def strip_trailing(col: Column | str, suffix: str) -> Column:
    """Remove every trailing repeat of ``suffix`` as a whole string.

    ``'United States..'`` loses both periods; with the suffix ``'ab'``,
    ``'xabab'`` becomes ``'x'`` while ``'xabba'`` stays, unlike a character-set trim.
    """
    if not suffix:
        raise ValueError("suffix must not be empty")
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, F.lit(f"(?:{regex_literal(suffix)})+\\z"), F.lit(""))


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(" "))


def starts_with(col: Column | str, prefix: str, collation: str | None = CI_AI) -> Column:
    """``LIKE 'prefix%'`` under the collation (Spark's LIKE rejects accent-blind collations)."""
    if collation == CI_AI_FOLDED:
        if not _is_plain(prefix):
            collation = CI_AI
        else:
            return F.startswith(text_key(col, collation), F.lit(prefix.lower()))
    return F.startswith(text_key(col, collation), F.lit(prefix))


def equals_any(col: Column | str, values: Sequence[str], collation: str | None = CI_AI) -> Column:
    """``col IN (values)`` under the collation; NULL never matches."""
    if collation == CI_AI_FOLDED:
        if not all(_is_plain(v) for v in values):
            collation = CI_AI
        else:
            return text_key(col, collation).isin([v.lower() for v in values])
    return text_key(col, collation).isin(list(values))
