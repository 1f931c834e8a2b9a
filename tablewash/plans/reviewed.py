"""Merges reports of several outlets into layoff events, with a pair model learned from reviewed pairs.

Outlets write a company's name with slips and other legal forms, round numbers,
leave values out and date an event a few days later.  Two reports of the same
days are compared if they agree on the beginning or the end of the name and on
two more fields, on the whole name and on the place, the number or the share laid
off, or on the beginning of the name and the place.
No block is as large as a company, since its events differ in those fields, and
reports that are equal in all columns are compared as one.

A logistic regression weighs how the fields of a pair agree.  It learns from the
reviewed pairs of three quarters of the companies; those of the others tell how
good it is.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.text import CI_AI_FOLDED, keyed, resolve_collation, text_key
from tablewash.operators.similarity import connected_components, spread
from tablewash.plans.matching import normalised
from tablewash.sources.layoffs import REPORT_NAMES
from tablewash.sources.workspace import materialize

# Endings that say nothing about which company is meant.
LEGAL_FORMS = ["incorporated", "inc", "corporation", "corp", "company", "co", "limited", "ltd", "llc", "plc", "gmbh",
               "group", "global", "holdings", "holding"]
# Blocks span so many days; each report stands in two of them, so reports half as far apart always meet.
BLOCK_DAYS = 8
# Two of these fields must agree for a comparison; with equal names, one of the first three is enough.
ANCHORS = ["location", "total_laid_off", "percentage_laid_off", "stage", "funds_raised_millions"]
FIELDS = ["location", "industry", "percentage_laid_off", "stage", "country", "funds_raised_millions"]
# One company in so many is left out of the training.
HELD_OUT = 4


def company_root(company: Column) -> Column:
    """Letters and digits of a name, without case, accents and legal form; the whole name if nothing else is in it."""
    letters = F.regexp_replace(text_key(company, CI_AI_FOLDED), r"[^\p{L}\p{N}]+", "")
    root = F.regexp_replace(letters, f"(?:{'|'.join(LEGAL_FORMS)})+$", "")
    return F.when(root == "", letters).otherwise(root)


def _nodes(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct reports with their comparison forms, and which one stands for each ``report_id``."""
    known = reports.groupBy("report_id").agg(F.min(F.struct("outlet", *REPORT_NAMES)).alias("_r")).select("report_id", "_r.*")
    rows, names = keyed(known, REPORT_NAMES, resolve_collation(known, REPORT_NAMES))
    groups = rows.groupBy(*names).agg(F.min(F.struct("report_id", "outlet", *REPORT_NAMES)).alias("_r"), F.count("*").alias("n_same"))
    nodes = materialize(normalised(groups.select("_r.*", "n_same")).select(
        F.col("report_id").alias("node"), "outlet", company_root(F.col("company")).alias("root"), F.datediff("_day", F.lit("2000-01-01")).alias("day"),
        "_norm.*", F.struct(*REPORT_NAMES).alias("report")), "compared_reports")
    first, found = keyed(nodes.select("node", "report.*"), REPORT_NAMES, resolve_collation(known, REPORT_NAMES), prefix="_of")
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(names, found)]
    return nodes, materialize(rows.select("report_id", *names).join(spread(first.select("node", *found)), same).select("report_id", "node"), "report_nodes")


def candidates(nodes: DataFrame) -> DataFrame:
    """Pairs of distinct reports (a, b), a < b, that share a block."""
    able = nodes.filter("root is not null and day is not null")
    # A slip spoils either the beginning or the end of a name, but not both.
    parts = {"start": F.left("root", F.lit(3)), "end": F.right("root", F.lit(6))}
    told = [(side, part, pair) for side, part in parts.items() for pair in combinations(ANCHORS, 2)]
    told += [("whole", F.col("root"), (field,)) for field in ANCHORS[:3]] + [("start", parts["start"], ("location",))]
    blocks = [F.when(F.concat(*[F.col(f).isNotNull().cast("string") for f in fields]) == "true" * len(fields), F.xxhash64(
                  F.lit(side), part, F.floor((F.col("day") + shift) / BLOCK_DAYS), F.lit(shift), *[c for f in fields for c in (F.lit(f), F.col(f))]))
              for side, part, fields in told for shift in (0, BLOCK_DAYS // 2)]
    members = able.select("node", F.explode(F.array_compact(F.array(*blocks))).alias("block"))
    a, b = (members.withColumnRenamed("node", side) for side in "ab")
    return a.join(spread(b), "block").filter("a < b").select("a", "b").distinct()


def _compared(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs with ``features`` that tell how their fields agree."""
    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.struct("outlet", "root", "day", "total_laid_off", *FIELDS).alias(f"_{name}"))

    def told(condition: Column) -> Column:
        return F.coalesce(condition.cast("double"), F.lit(0.0))

    def both(field: str) -> tuple[Column, Column]:
        return F.col(f"_a.{field}"), F.col(f"_b.{field}")

    (name, other), (day, other_day), (n, m) = both("root"), both("day"), both("total_laid_off")
    edits = F.levenshtein(name, other).cast("double")
    gap = F.abs(day - other_day)
    columns = {"edits": F.least(F.coalesce(edits, F.lit(6.0)), F.lit(6.0)), "same_name": told(edits == 0), "slip": told(edits.between(1, 2)),
               "gap": F.least(F.coalesce(gap.cast("double"), F.lit(10.0)), F.lit(10.0)), "far": told(gap > 3),
               "same_outlet": told(F.equal_null(*both("outlet"))), "same_total": told(n == m),
               # A number rounded to two digits is off by a twentieth at most.
               "near_total": told((n != m) & (F.abs(n - m) * 20 <= F.greatest(n, m))),
               "other_total": told(F.abs(n - m) * 20 > F.greatest(n, m))}
    for field in FIELDS:
        a, b = both(field)
        columns |= {f"same_{field}": told(a == b), f"other_{field}": told(a != b)}
    rows = pairs.join(spread(side("a")), "a").join(spread(side("b")), "b")
    known = [c for c in pairs.columns if c not in ("a", "b")]
    rows = rows.select("a", "b", *known, F.least(name, other).alias("company"), *[c.alias(f"f_{k}") for k, c in columns.items()])
    return VectorAssembler(inputCols=[f"f_{k}" for k in columns], outputCol="features").transform(rows).select("a", "b", *known, "company", "features")


def reviewed_pairs(reviews: DataFrame, placed: DataFrame) -> DataFrame:
    """Pairs of distinct reports with the verdict of most reviews as ``label``; undecided ones are left out."""
    a, b = (placed.select(F.col("report_id").alias(k), F.col("node").alias(n)) for k, n in (("report_id", "_x"), ("other_report_id", "_y")))
    told = reviews.filter("same_event is not null").select("report_id", "other_report_id", "same_event").distinct()
    pairs = told.join(spread(a), "report_id").join(spread(b), "other_report_id").filter("_x != _y")
    return (pairs.groupBy(F.least("_x", "_y").alias("a"), F.greatest("_x", "_y").alias("b"))
            .agg(F.sum(F.when(F.col("same_event"), 1).otherwise(-1)).alias("votes")).filter("votes != 0")
            .select("a", "b", (F.col("votes") > 0).cast("double").alias("label")))


def _held_out(company: Column) -> Column:
    return F.pmod(F.xxhash64(company), F.lit(HELD_OUT)) == 0


def _scored(pairs: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    return model.transform(pairs).withColumn("chance", vector_to_array("probability")[1])


def match_reviewed(reports: DataFrame, reviews: DataFrame, threshold: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """Events of all reports, and how good the matching is on companies that the model hasn't seen.

    The first table has ``report_id``, ``event_id``, the smallest ``report_id``
    of the event, and ``n_reports``.  Reports without a company or a readable
    date are matched only with equal ones.  The second has one row: the reviewed
    pairs held out, how many of them are one event, the share of these that is
    compared at all (``blocking_recall``), and ``precision`` and ``recall`` of
    the links.

    Without reviews of both kinds there is nothing to learn, and only equal
    reports are merged.
    """
    nodes, placed = _nodes(reports)
    reviewed = materialize(_compared(reviewed_pairs(reviews, placed), nodes), "reviewed_pairs")
    known = reviewed.filter(~_held_out(F.col("company")))
    pairs = materialize(candidates(nodes), "candidate_pairs")
    if known.select("label").distinct().count() < 2:
        links = pairs.limit(0)
    else:
        model = LogisticRegression(maxIter=100, regParam=1e-4).fit(known)
        links = materialize(_scored(_compared(pairs, nodes), model).filter(F.col("chance") >= threshold).select("a", "b"), "event_links")
    events = connected_components(links).withColumnRenamed("vertex", "node")
    found = placed.join(spread(events), "node", "left").select("report_id", F.coalesce("component", "node").alias("event_id"))
    sizes = materialize(found.groupBy("event_id").agg(F.count("*").alias("n_reports")), "events")

    judged = (reviewed.filter(_held_out(F.col("company"))).join(spread(pairs.withColumn("compared", F.lit(True))), ["a", "b"], "left")
              .join(spread(links.withColumn("linked", F.lit(True))), ["a", "b"], "left"))
    same = F.col("label") == 1
    right = F.count_if(same & F.col("linked"))
    quality = judged.agg(
        F.count("*").alias("n_reviewed"), F.count_if(same).alias("n_same"),
        F.try_divide(F.count_if(same & F.col("compared")), F.count_if(same)).alias("blocking_recall"),
        F.try_divide(right, F.count("linked")).alias("precision"), F.try_divide(right, F.count_if(same)).alias("recall"))
    return found.join(spread(sizes), "event_id").select("report_id", "event_id", "n_reports"), quality
