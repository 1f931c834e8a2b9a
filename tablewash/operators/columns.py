"""Schema changes and projections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType

from tablewash.functions.dates import parse_date_strict, parse_date_text
from tablewash.functions.text import resolve_name


def project(df: DataFrame, *cols: str, **exprs: Column) -> DataFrame:
    """Select named columns (``"*"`` for all) plus aliased expressions, in order."""
    picked = [F.col("*") if c == "*" else F.col(f"`{resolve_name(df, c)}`") for c in cols]
    return df.select(*picked, *[e.alias(n) for n, e in exprs.items()])


def add_column(df: DataFrame, name: str, dtype: DataType | str) -> DataFrame:
    """Add a typed, all-NULL column at the end; an existing name (any case) is an error."""
    if any(c.lower() == name.lower() for c in df.columns):
        raise ValueError(f"column {name!r} already exists")
    return df.withColumn(name, F.lit(None).cast(dtype))


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Remove named columns, keeping the rest in order; an unknown name is an error."""
    drop = {resolve_name(df, c) for c in cols}
    return df.select(*[f"`{c}`" for c in df.columns if c not in drop])


def change_column_type(df: DataFrame, col: str, dtype: DataType | str,
                       strict: bool = True) -> DataFrame:
    """Convert a column to ``dtype`` in place, keeping its position.

    Text to DATE accepts exactly ``yyyy-MM-dd`` naming a real day.  Values that
    do not convert raise in strict mode and become NULL otherwise.
    """
    name = resolve_name(df, col)
    source = df.schema[name].dataType
    target = DateType() if str(dtype).lower() in ("date", "datetype()") else dtype
    c = F.col(f"`{name}`")
    if isinstance(target, DateType) and isinstance(source, StringType):
        new = parse_date_strict(c, "yyyy-MM-dd") if strict else parse_date_text(c, "yyyy-MM-dd")
    elif strict:
        new = c.cast(target)
    else:
        new = c.try_cast(target)
    return df.select(*[new.alias(name) if x == name else F.col(f"`{x}`") for x in df.columns])
