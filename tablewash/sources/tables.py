"""Table sources and sinks: staging copies, typed working tables, appends.

A table is a Parquet directory.  Cleaning never changes a table in place:
operators return new DataFrames and these sinks write them to a target that is
not being read.  Only :func:`reset_stage` replaces an existing table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def scan_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read every row and column of a table, optionally projected onto ``schema``."""
    df = spark.read.parquet(path)
    if schema is not None:
        df = df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def _nullable(schema: StructType) -> StructType:
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])


def create_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Create an empty table from declared column types, all nullable.

    An existing table at ``path`` is an error.
    """
    empty = spark.createDataFrame([], _nullable(schema))
    empty.write.mode("errorifexists").parquet(path)
    return spark.read.schema(_nullable(schema)).parquet(path)


def stage_copy(df: DataFrame, path: str) -> DataFrame:
    """Clone ``df`` into a new staging table with the same schema, every row copied.

    A staging table that already exists is an error rather than being overwritten.
    """
    spark = df.sparkSession
    schema = _nullable(df.schema)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)


def insert_select(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Append ``df`` to an existing table under an explicit column list.

    ``df``'s columns are matched to ``columns`` by position; target columns not
    listed become NULL; values are cast to the target's declared types.  Without
    ``columns``, ``df`` fills the target's leading columns by position.
    """
    spark = df.sparkSession
    target = spark.read.parquet(path).schema
    names = [f.name.lower() for f in target.fields]
    columns = list(columns) if columns is not None else [f.name for f in target.fields][: len(df.columns)]
    if len(columns) != len(df.columns):
        raise ValueError(f"{len(df.columns)} values for {len(columns)} columns")
    listed = {}
    for name, src in zip(columns, df.columns):
        if name.lower() not in names:
            raise ValueError(f"target has no column {name!r}")
        if name.lower() in listed:
            raise ValueError(f"column {name!r} listed twice")
        listed[name.lower()] = src
    out = df.select(*[
        (F.col(f"`{listed[f.name.lower()]}`") if f.name.lower() in listed else F.lit(None))
        .cast(f.dataType).alias(f.name)
        for f in target.fields])
    out.write.mode("append").parquet(path)
    return spark.read.schema(_nullable(target)).parquet(path)


def load_typed_table(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Create a working table from ``schema`` and load ``df`` into it by position.

    Columns of the schema beyond ``df``'s width (such as a helper row number)
    start as NULL.
    """
    spark = df.sparkSession
    create_table(spark, path, schema)
    return insert_select(df, path, [f.name for f in schema.fields][: len(df.columns)])


def reset_stage(raw: DataFrame, path: str) -> DataFrame:
    """Replace whatever the working table at ``path`` holds with the raw rows.

    Stands in for a rollback: the previous contents are overwritten, not appended
    to, and running it twice gives the same table.
    """
    spark = raw.sparkSession
    schema = _nullable(raw.schema)
    raw.write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table and return the table as written."""
    schema = _nullable(df.schema)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)
