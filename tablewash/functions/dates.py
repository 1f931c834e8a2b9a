"""Date text parsing.

Spark's ``M/d/yyyy`` pattern alone is too permissive (it reads ``003/6/2023``),
so every layout is guarded by a regular expression that fixes the digit counts
and forbids anything around the value; ``try_to_date`` then rejects impossible
days such as ``2/30/2023``.  All of it stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts: (Spark pattern, exact shape of the text).
MDY = ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z")
MDY_SHORT = ("M/d/yy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z")
DMY_SHORT = ("d/M/yy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z")
ISO = ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")

LAYOUTS = {"M/d/yyyy": MDY, "M/d/yy": MDY_SHORT, "d/M/yy": DMY_SHORT, "yyyy-MM-dd": ISO}


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date_text(col: Column | str, pattern: str = "M/d/yyyy") -> Column:
    """The DATE written by ``col`` in ``pattern``, or NULL when it does not parse.

    Two-digit years follow the source database: 00-69 are 2000-2069 and 70-99
    are 1970-1999.
    """
    if pattern not in LAYOUTS:
        raise ValueError(f"unsupported date pattern {pattern!r}; use one of {sorted(LAYOUTS)}")
    spark_pattern, shape = LAYOUTS[pattern]
    c = _col(col)
    parsed = F.when(c.rlike(shape), F.try_to_date(c, spark_pattern))
    if spark_pattern.endswith("yy") and not spark_pattern.endswith("yyyy"):
        parsed = F.when(F.year(parsed) >= 2070, F.add_months(parsed, -1200)).otherwise(parsed)
    return parsed


def parse_date_strict(col: Column | str, pattern: str = "M/d/yyyy") -> Column:
    """Like :func:`parse_date_text`, but a non-NULL text that does not parse raises."""
    c = _col(col)
    parsed = parse_date_text(c, pattern)
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"date text does not match {pattern}: "), c))
                  .cast("date")).otherwise(parsed)


def date_format_class(col: Column | str) -> Column:
    """Name the layout a date text is written in, the first that fits.

    ``null``, ``m/d/yyyy``, ``yyyy-mm-dd``, ``m/d/yy`` (a real day in 2000-2099)
    or ``other``.
    """
    c = _col(col)
    short = F.when(c.rlike(MDY_SHORT[1]), F.try_to_date(F.concat(
        F.regexp_extract(c, r"^([0-9]{1,2}/[0-9]{1,2}/)", 1), F.lit("20"),
        F.regexp_extract(c, r"([0-9]{2})\z", 1)), "M/d/yyyy"))
    return (F.when(c.isNull(), F.lit("null"))
            .when(parse_date_text(c, "M/d/yyyy").isNotNull(), F.lit("m/d/yyyy"))
            .when(parse_date_text(c, "yyyy-MM-dd").isNotNull(), F.lit("yyyy-mm-dd"))
            .when(short.isNotNull(), F.lit("m/d/yy"))
            .otherwise(F.lit("other")))
