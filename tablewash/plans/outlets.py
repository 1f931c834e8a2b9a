"""Compares the report table with what outlets published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.dates import parse_date_text
from tablewash.functions.names import bare_name_key
from tablewash.functions.text import CI_AI, text_key
from tablewash.operators.similarity import spread
from tablewash.sources.workspace import materialize

MOST_EDITS = 2
#: Names shorter than this match only if they are equal.
SHORTEST_EDITED = 8
#: Up to this length names are found by what deletions leave of them, and longer ones by their thirds.
LONGEST_BY_DELETION = 30
PIECES = MOST_EDITS + 1
DAYS_LATE = 3


def _deletions(name: Column) -> Column:
    """Hashes of a name and of all that one or two deletions leave; names two edits apart share at least one."""
    def shorter(text: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
            F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    once = F.array_distinct(shorter(name))
    left = F.flatten(F.array(F.array(name), once, F.flatten(F.transform(once, shorter))))
    return F.array_distinct(F.transform(left, lambda text: F.xxhash64(text)))


def _pieces(name: Column, slack: int) -> Column:
    """Hashes of the thirds of a name, as cut in names up to ``slack`` longer or shorter and moved by up to ``slack``.

    Two edits leave one of three pieces whole, at most two places away.
    """
    found = []
    for longer in range(-slack, slack + 1):
        length = F.length(name) + longer
        for piece in range(PIECES):
            start, end = (F.floor(length * k / PIECES).cast("int") for k in (piece, piece + 1))
            found += [F.xxhash64(length, F.lit(piece), F.substring(name, start + 1 + moved, end - start))
                      for moved in range(-slack, slack + 1)]
    return F.array_distinct(F.array(*found))


def _near_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of ``outlet_key`` and ``company_key`` that are one or two edits apart, with ``edits``."""
    def candidates(name: str, longest: bool, slack: int) -> DataFrame:
        table = (names if name == "outlet_key" else known).filter(F.length(name) >= SHORTEST_EDITED)
        if longest:
            return table.filter(F.length(name) > LONGEST_BY_DELETION - MOST_EDITS).select(
                name, F.explode(_pieces(F.col(name), slack)).alias("part"))
        return table.filter(F.length(name) <= LONGEST_BY_DELETION).select(name, F.explode(_deletions(F.col(name))).alias("part"))

    edits = F.levenshtein("outlet_key", "company_key", MOST_EDITS)
    pairs = [candidates("outlet_key", longest, MOST_EDITS).join(spread(candidates("company_key", longest, 0)), "part")
             .select("outlet_key", "company_key", edits.alias("edits")).filter(F.col("edits") >= 0) for longest in (False, True)]
    return pairs[0].unionByName(pairs[1]).distinct()


def match_outlet_companies(raw: DataFrame, outlet_reports: DataFrame) -> DataFrame:
    """For each company name key of the outlets, the nearest one of the report table, at most two edits away.

    Names meet only if they share a part that two edits can't destroy, so no
    name is compared with all others.  Names with an equal partner are settled first.
    """
    def named(table: DataFrame, name: str, *more: str) -> DataFrame:
        return table.filter(F.col("company").isNotNull()).select(*more, bare_name_key("company").alias(name)).filter(F.col(name) != "")

    written = materialize(named(outlet_reports.select("report_id", "company").distinct(), "outlet_key", "report_id")
                          .groupBy("outlet_key").agg(F.countDistinct("report_id").alias("n_reports")), "outlet_names")
    known = materialize(named(raw.select("company").distinct(), "company_key").distinct(), "company_names")
    equal = written.select("outlet_key").join(known, F.col("outlet_key") == F.col("company_key")).select(
        "outlet_key", "company_key", F.lit(0).alias("edits"))
    others = written.select("outlet_key").join(known, F.col("outlet_key") == F.col("company_key"), "left_anti")
    nearest = equal.unionByName(_near_names(others, known)).groupBy("outlet_key", "edits").agg(
        F.min("company_key").alias("company_key"), F.count("*").alias("n_nearest"))
    nearest = nearest.groupBy("outlet_key").agg(F.min(F.struct("edits", "company_key", "n_nearest")).alias("best"))
    return written.join(nearest, "outlet_key", "left").select(
        "outlet_key", "n_reports", "best.company_key", "best.edits", F.coalesce("best.n_nearest", F.lit(0)).alias("n_nearest"))


def outlet_confirmations(cleaned: DataFrame, outlet_reports: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """Each cleaned report with the number of outlets and reports that confirm it, and the numbers they give.

    A report confirms a row of its company if it is dated up to three days
    later and names the same location, or if either names none.  Reports are
    added up per company, day, location and outlet before they meet the rows.
    """
    told = outlet_reports.dropDuplicates(["report_id"]).select(
        "outlet", "total_laid_off", bare_name_key("company").alias("name"), text_key("location", collation).alias("place"),
        F.coalesce(parse_date_text("date"), parse_date_text("date", "yyyy-MM-dd")).alias("told_on"))
    told = (told.filter((F.col("name") != "") & F.col("told_on").isNotNull())
            .withColumn("day", F.explode(F.array(*[F.date_sub("told_on", late) for late in range(DAYS_LATE + 1)])))
            .groupBy("name", "day", "place", "outlet")
            .agg(F.count("*").alias("n"), F.min("total_laid_off").alias("lowest"), F.max("total_laid_off").alias("highest")))
    rows = materialize(cleaned.withColumn("_name", bare_name_key("company")), "named_reports")
    place = text_key("location", collation)
    asked = rows.filter((F.col("_name") != "") & F.col("date").isNotNull()).select(
        F.col("_name").alias("name"), F.col("date").alias("day"), place.alias("own_place")).distinct()
    found = (asked.join(told, ["name", "day"])
             .filter(F.col("own_place").isNull() | F.col("place").isNull() | (F.col("own_place") == F.col("place")))
             .groupBy("name", "day", "own_place")
             .agg(F.countDistinct("outlet").alias("n_outlets"), F.sum("n").alias("n_outlet_reports"),
                  F.min("lowest").alias("lowest_total"), F.max("highest").alias("highest_total")))
    joined = rows.join(found, (F.col("_name") == F.col("name")) & (F.col("date") == F.col("day"))
                       & F.equal_null(place, F.col("own_place")), "left")
    return joined.select(*cleaned.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_outlets", "n_outlet_reports")],
                         "lowest_total", "highest_total")


def industry_synonyms(raw: DataFrame, aliases: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """For each industry spelling, the more widely used spelling with which it shares most companies.

    Companies with the same set of spellings are counted together first, so
    pairs of spellings are formed once per set, not once per company.
    """
    used = raw.filter(F.col("company").isNotNull() & (F.btrim("industry") != ""))
    sets = (used.groupBy(text_key("company", collation).alias("_c")).agg(F.array_sort(F.collect_set("industry")).alias("spellings"))
            .groupBy("spellings").agg(F.count("*").alias("n")))
    sets = materialize(sets, "spelling_sets")
    sizes = sets.select(F.explode("spellings").alias("industry"), "n").groupBy("industry").agg(F.sum("n").alias("n_companies"))
    shared = (sets.select("spellings", "n", F.explode("spellings").alias("industry"))
              .select("industry", "n", F.explode("spellings").alias("suggestion"))
              .groupBy("industry", "suggestion").agg(F.sum("n").alias("n_shared")))
    larger = (shared.join(sizes, "industry")
              .join(sizes.select(F.col("industry").alias("suggestion"), F.col("n_companies").alias("n_larger")), "suggestion")
              .filter(F.col("n_larger") > F.col("n_companies")))
    order = Window.partitionBy("industry").orderBy(F.col("n_shared").desc(), "suggestion")
    best = larger.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") == 1)
    listed = aliases.select(F.col("alias").alias("industry"), F.col("industry").alias("listed_as"))
    return best.join(listed, "industry", "left").select(
        "industry", "n_companies", "suggestion", "n_shared", (F.col("n_shared") / F.col("n_companies")).alias("share"), "listed_as")
