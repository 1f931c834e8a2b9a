"""Reports that arrive after the first load, in delivery batches.

Merging keeps, under a state folder, two tables for everything received so
far: ``distinct`` (one row per group of equal raw reports, the code-point
smallest) and ``cleaned`` (the cleaning of all of it).  Removing duplicates is
a min-aggregation, so the distinct rows of (old distinct rows + new rows) are
the distinct rows of everything received; the later steps are re-run over
them.

Both tables are split into buckets by a hash of the company's comparison key,
about ``ROWS_PER_BUCKET`` rows each as sized at the first merge.  Duplicate
groups and industry donors never span companies, so a merge reads and
rewrites only the buckets its new rows fall in.  (When the text cannot use
the exact binary keys of ``resolve_collation``, Spark cannot hash by the
collation and the state is one bucket.)

Every merge writes its buckets to a fresh version folder and commits last, by
appending to a log the buckets it wrote, the batches (or stream epochs) it
holds and a commit row.  A run that stops before the commit leaves a folder
that no log row names, so a restart ends in the same table, and a batch that
is already in the log is never merged twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from tablewash.functions.dates import parse_date_text
from tablewash.functions.text import BINARY, CI_AI, CI_AI_FOLDED, resolve_collation, text_key
from tablewash.operators.duplicates import drop_duplicate_rows
from tablewash.plans import cleaning
from tablewash.sources.layoffs import RAW_SCHEMA, REPORT_COLUMNS, REPORT_NAMES, report_columns

# Log rows: kind ('batch', 'epoch', 'bucket' or 'commit'), the batch, epoch or bucket
# number, the version, its folder and the number of buckets the state is split into.
_LOG_SCHEMA = StructType([StructField("kind", StringType(), False),
                          StructField("id", LongType(), True),
                          StructField("version", LongType(), False),
                          StructField("folder", StringType(), False),
                          StructField("buckets", IntegerType(), False)])
# The first merge splits the state into about this many rows per bucket, at most MAX_BUCKETS.
ROWS_PER_BUCKET = 4_000_000
MAX_BUCKETS = 4096


def cross_batch_duplicates(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Batch rows whose nine report columns equal some raw row exactly (NULL equals NULL).

    The raw side is reduced to distinct rows first (a hash aggregation, partial
    before its shuffle), so a row copied many times is one build row.
    """
    raw = raw.select(*REPORT_NAMES).dropDuplicates()
    cond = None
    for c in REPORT_NAMES:
        eq = batches[c].eqNullSafe(raw[c])
        cond = eq if cond is None else cond & eq
    return batches.join(raw, cond, "left_semi").select("batch_id", "received_at", *REPORT_NAMES)


def utc_day(ts) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_batch_rows(batches: DataFrame, limit_days: int = 90) -> DataFrame:
    """Rows received more than ``limit_days`` after the layoff date they describe."""
    event = parse_date_text(F.col("date"), cleaning.DATE_PATTERN)
    out = batches.select("batch_id", "received_at", "company", "date", event.alias("event_date"))
    out = out.withColumn("days_late", F.datediff(utc_day(F.col("received_at")), F.col("event_date")))
    return out.filter(F.col("days_late") > limit_days)


def _log(spark: SparkSession, state_dir: str) -> list[tuple]:
    """Every log row.  The log is metadata: a few rows per merge, whatever the data size."""
    try:
        return [tuple(r) for r in spark.read.schema(_LOG_SCHEMA).parquet(f"{state_dir}/log").collect()]
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise


def _committed(log: list[tuple]) -> tuple[int, int] | None:
    commits = [(v, b) for kind, _, v, _, b in log if kind == "commit"]
    return max(commits) if commits else None


def _bucket_folders(log: list[tuple], buckets: int) -> dict[int, str]:
    """For each bucket of the current split, the folder of the latest version that wrote it."""
    latest: dict[int, tuple[int, str]] = {}
    for kind, ident, version, folder, b in log:
        if kind == "bucket" and b == buckets and (ident not in latest or latest[ident][0] < version):
            latest[int(ident)] = (version, folder)
    return {k: f for k, (_, f) in latest.items()}


def merged_version(spark: SparkSession, state_dir: str) -> tuple[int, int] | None:
    """The latest committed version and its number of buckets, or None before the first merge."""
    return _committed(_log(spark, state_dir))


def _read_buckets(spark: SparkSession, folders: dict[int, str], table: str, schema: StructType,
                  only: set[int] | None = None) -> DataFrame | None:
    """The rows of ``table`` in the given buckets, each from its latest folder (partition-pruned)."""
    by_folder: dict[str, list[int]] = {}
    for b, folder in folders.items():
        if only is None or b in only:
            by_folder.setdefault(folder, []).append(b)
    with_bucket = StructType(schema.fields + [StructField("_bucket", IntegerType(), True)])
    parts = [spark.read.schema(with_bucket).parquet(f"{folder}/{table}")
             .filter(F.col("_bucket").isin(sorted(bs))).drop("_bucket")
             for folder, bs in sorted(by_folder.items())]
    out = None
    for part in parts:
        out = part if out is None else out.unionByName(part)
    return out


_CLEANED_SCHEMA = StructType([StructField(n, DateType() if n == "date" else t, True)
                              for n, t in REPORT_COLUMNS])


def _table(spark: SparkSession, log: list[tuple], state_dir: str) -> DataFrame:
    committed = _committed(log)
    if committed is None:
        raise ValueError(f"nothing merged under {state_dir}")
    table = _read_buckets(spark, _bucket_folders(log, committed[1]), "cleaned", _CLEANED_SCHEMA)
    return table if table is not None else spark.createDataFrame([], _CLEANED_SCHEMA)


def merged_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The cleaned table of the latest committed merge."""
    return _table(spark, _log(spark, state_dir), state_dir)


def _bucket_of(company, collation: str | None, buckets: int):
    if buckets == 1:
        return F.lit(0)
    return F.pmod(F.xxhash64(text_key(company, collation)), F.lit(buckets)).cast("int")


def _write_buckets(df: DataFrame, folder: str, collation: str | None, buckets: int) -> None:
    """Write ``df`` split into bucket folders (one plain folder when there is one bucket)."""
    if buckets == 1:
        df.write.mode("errorifexists").parquet(f"{folder}/_bucket=0")
        return
    df.withColumn("_bucket", _bucket_of(F.col("company"), collation, buckets)) \
        .write.mode("errorifexists").partitionBy("_bucket").parquet(folder)


def _merge(new_rows: DataFrame, state_dir: str, log: list[tuple], marks: list[tuple[str, int]],
           raw: DataFrame | None = None, collation: str | None = CI_AI) -> DataFrame:
    """Merge ``new_rows`` (and, on the first merge, ``raw``) and commit the version with ``marks``."""
    spark = new_rows.sparkSession
    committed = _committed(log)
    incoming = report_columns(new_rows)
    if committed is None and raw is not None:
        incoming = report_columns(raw).unionByName(incoming)
    folders = {} if committed is None else _bucket_folders(log, committed[1])

    def carry_all(rows: DataFrame) -> DataFrame:
        old = _read_buckets(spark, folders, "distinct", RAW_SCHEMA)
        return rows if old is None else old.unionByName(rows)

    if committed is not None and committed[1] == 1:
        # A one-bucket state is rewritten whole, and checked whole for the fast keys.
        incoming, folders = carry_all(incoming), {}
    collation = resolve_collation(incoming, None, collation)
    if committed is None:
        wanted = min(MAX_BUCKETS, max(1, -(-incoming.count() // ROWS_PER_BUCKET)))
    else:
        wanted = committed[1]
    buckets = wanted if collation in (CI_AI_FOLDED, BINARY, None) else 1
    if committed is not None and committed[1] != buckets and folders:
        # New rows cannot use the fast keys: fold every old row into one bucket.
        incoming, folders = carry_all(incoming), {}
    version = 0 if committed is None else committed[0] + 1
    if buckets == 1:
        touched = {0}
    else:
        # Bucket numbers are bounded by the bucket count.
        touched = {int(r[0]) for r in incoming.select(_bucket_of(F.col("company"), collation, buckets))
                   .distinct().collect()}
    previous = _read_buckets(spark, folders, "distinct", RAW_SCHEMA, touched)
    received = incoming if previous is None else previous.unionByName(incoming)
    out = f"{state_dir}/v{version}-{uuid.uuid4().hex}"
    _write_buckets(drop_duplicate_rows(received, collation=collation), f"{out}/distinct", collation, buckets)
    distinct = spark.read.schema(RAW_SCHEMA).parquet(f"{out}/distinct")
    _write_buckets(cleaning.clean_distinct(distinct, collation=collation), f"{out}/cleaned", collation, buckets)
    # A touched bucket with no rows left reads as empty from this version's folder.
    new_log = [("bucket", b, version, out, buckets) for b in sorted(touched)]
    new_log += [(kind, ident, version, out, buckets) for kind, ident in marks]
    new_log.append(("commit", None, version, out, buckets))
    spark.createDataFrame(new_log, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{state_dir}/log")
    return _table(spark, log + new_log, state_dir)


def merge_batches(raw: DataFrame, batches: DataFrame, state_dir: str,
                  batch_ids: Sequence[int] | None = None, collation: str | None = CI_AI) -> DataFrame:
    """Merge the given (or all) batches into the cleaned table under ``state_dir``.

    Every row counts, also one delivered later under a batch id that was merged
    before; rows that the table has already change nothing.  Returns the cleaned
    table of the committed version.
    """
    log = _log(raw.sparkSession, state_dir)
    if batch_ids is not None:
        batches = batches.filter(F.col("batch_id").isin([int(b) for b in batch_ids]))
    return _merge(batches, state_dir, log, [("batch", int(b)) for b in sorted(set(batch_ids or []))], raw=raw, collation=collation)


def merge_epoch(rows: DataFrame, state_dir: str, epoch: int, collation: str | None = CI_AI) -> DataFrame:
    """Merge one micro-batch of report rows into the cleaned table under ``state_dir``.

    An epoch that is already committed (replayed after a restart) changes nothing.
    """
    spark = rows.sparkSession
    log = _log(spark, state_dir)
    if any(kind == "epoch" and ident == epoch for kind, ident, *_ in log):
        return _table(spark, log, state_dir)
    return _merge(rows, state_dir, log, [("epoch", epoch)], collation=collation)


def resend_counts_by_batch(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Per delivery batch: rows, copies within it, repeats of earlier batches and of the raw table.

    Reports compare exactly (code point, NULL equal to NULL).  ``n_within``
    counts a batch's rows beyond the first of each report in it;
    ``n_seen_before`` its rows whose report arrived in a batch with a smaller
    id; ``n_in_raw`` its rows whose report is in the raw table.  Rows are first
    counted per (report, batch), so a report repeated many times is one row
    from then on, and the first batch of each report comes from a window over
    the batches that hold it.
    """
    per = batches.groupBy(*REPORT_NAMES, "batch_id").agg(F.count(F.lit(1)).alias("_n"))
    first = Window.partitionBy(*REPORT_NAMES)
    per = per.withColumn("_first", F.min("batch_id").over(first))
    known = raw.select(*REPORT_NAMES).dropDuplicates().withColumn("_in_raw", F.lit(True))
    cond = None
    for c in REPORT_NAMES:
        eq = per[c].eqNullSafe(known[c])
        cond = eq if cond is None else cond & eq
    flagged = per.join(known, cond, "left").select(per["batch_id"], per["_n"], per["_first"],
                                                   F.coalesce(known["_in_raw"], F.lit(False)).alias("_raw"))
    return flagged.groupBy("batch_id").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("n_within"),
        F.sum(F.when(F.col("batch_id") > F.col("_first"), F.col("_n")).otherwise(0)).cast("bigint")
        .alias("n_seen_before"),
        F.sum(F.when(F.col("_raw"), F.col("_n")).otherwise(0)).cast("bigint").alias("n_in_raw"))
