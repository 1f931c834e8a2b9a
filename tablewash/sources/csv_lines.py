"""Parse raw export lines into the nine-column report schema.

The exports arrive as text, one row per physical line, keyed by file and line
number.  Each line is classified as ``good``, ``bad`` (with a reason) or
``skipped`` (header or blank) with built-in regular expressions, so parsing
runs in the JVM, partitioned like any scan; no line depends on another.

Rules, per line: drop one trailing ``\\r`` and a leading U+FEFF; skip the
header and lines that are empty or only spaces.  Fields are separated by
commas; a field starting with ``"`` is quoted, ends at a lone closing quote
followed by a comma or the line end, and ``""`` inside it is one quote.  A line
is bad if a quote is unterminated, text follows a closing quote, it has other
than nine fields, or an integer field is not an optional ``-`` and digits
within 32-bit range.  An empty field or the unquoted text ``NULL`` is NULL;
other text stays as written, untrimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.sources.layoffs import REPORT_COLUMNS, REPORT_NAMES

HEADER = ",".join(REPORT_NAMES)

# Repeated groups give nothing back (*+), so a long field or line needs no deeper stack.
_QUOTED = r'"(?:[^"]|"")*+"'
_FIELD = rf'(?:{_QUOTED}|[^",][^,]*|)'
_WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_NINE_FIELDS = rf"^{_FIELD}(?:,{_FIELD}){{8}}\z"
_UNTERMINATED = rf'^(?:{_FIELD},)*+"(?:[^"]|"")*+\z'
_TEXT_AFTER_QUOTE = rf'^(?:{_FIELD},)*+{_QUOTED}[^,]'
# One match per field of a well-formed line.
_EACH_FIELD = rf'(?<=^|,)({_QUOTED}|[^",][^,]*|)'
_INTEGER = r"^-?[0-9]+\z"


def classify_lines(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no",
                   text_col: str = "line") -> DataFrame:
    """Classify and parse every line.

    Returns ``source_file``, ``source_line``, ``line`` (the cleaned text),
    ``status`` ('good', 'bad' or 'skipped'), ``reason`` (for bad lines) and the
    nine report columns (NULL unless good).
    """
    text = F.regexp_replace(F.regexp_replace(F.col(text_col), r"\r\z", ""), r"^\uFEFF", "")
    df = lines.select(F.col(file_col).alias("source_file"),
                      F.col(line_no_col).cast("int").alias("source_line"), text.alias("line"))
    line = F.col("line")
    raw_fields = F.regexp_extract_all(line, F.lit(_EACH_FIELD), 1)
    df = df.withColumn("_raw", F.when(line.rlike(_NINE_FIELDS), raw_fields))
    values = F.transform(F.col("_raw"), lambda f: F.when(
        F.startswith(f, F.lit('"')),
        F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')))
        .when((f == F.lit("")) | (f == F.lit("NULL")), F.lit(None)).otherwise(f))
    df = df.withColumn("_val", values)
    int_idx = [i for i, (_, t) in enumerate(REPORT_COLUMNS) if t.simpleString() == "int"]
    int_ok = F.lit(True)
    for i in int_idx:
        v = F.col("_val")[i]
        int_ok = int_ok & (v.isNull() | (v.rlike(_INTEGER) & v.try_cast("int").isNotNull()))
    status = (F.when((line == F.lit(HEADER)) | (F.btrim(line, F.lit(" ")) == F.lit("")), F.lit("skipped"))
              .when(F.col("_raw").isNotNull() & int_ok, F.lit("good"))
              .otherwise(F.lit("bad")))
    reason = (F.when(status != F.lit("bad"), F.lit(None))
              .when(F.col("_raw").isNotNull(), F.lit("bad_integer"))
              .when(line.rlike(_UNTERMINATED), F.lit("unterminated_quote"))
              .when(line.rlike(_TEXT_AFTER_QUOTE), F.lit("text_after_quote"))
              .when(line.rlike(_WELL_FORMED), F.lit("field_count"))
              .otherwise(F.lit("malformed")))
    good = status == F.lit("good")
    parsed = [F.when(good, F.col("_val")[i].cast(t)).alias(n) for i, (n, t) in enumerate(REPORT_COLUMNS)]
    return df.select("source_file", "source_line", "line", status.alias("status"), reason.alias("reason"),
                     *parsed)
