"""Scalar behaviour of the expression helpers: dates, trimming, prefixes, keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewash.functions.dates import date_format_class, parse_date_strict, parse_date_text
from tablewash.functions.text import (
    BINARY, CI_AI, CI_AI_FOLDED, resolve_collation, starts_with, strip_spaces, strip_trailing, text_key,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_month_day_year_dates(spark):
    values = ["3/6/2023", "03/06/2023", "2/29/2020", None, "2/30/2023", "13/1/2023", "", "NULL",
              "3/6/23", "3/6/2023 x", "2023-03-06", "3/6/2023 ", "003/6/2023", "3/6/02023"]
    got = [r[0] for r in one_col(spark, values).select(parse_date_text("v")).collect()]
    d = dt.date
    assert got == [d(2023, 3, 6), d(2023, 3, 6), d(2020, 2, 29)] + [None] * 11


def test_two_digit_years_follow_the_source_database(spark):
    got = [r[0] for r in one_col(spark, ["3/6/69", "3/6/70", "31/12/99"])
           .select(parse_date_text("v", "d/M/yy")).collect()]
    assert got == [dt.date(2069, 6, 3), dt.date(1970, 6, 3), dt.date(1999, 12, 31)]


def test_strict_dates_raise(spark):
    with pytest.raises(Exception):
        one_col(spark, ["2/30/2023"]).select(parse_date_strict("v")).collect()
    assert one_col(spark, [None, "1/2/2023"]).select(parse_date_strict("v")).count() == 2


def test_date_layout_classes(spark):
    values = [None, "3/6/2023", "2023-03-06", "3/6/23", "2/30/23", "2023-02-30", "x", "3/6/2023 "]
    got = [r[0] for r in one_col(spark, values).select(date_format_class("v")).collect()]
    assert got == ["null", "m/d/yyyy", "yyyy-mm-dd", "m/d/yy", "other", "other", "other", "other"]


def test_trailing_suffix_is_a_whole_string(spark):
    got = [r[0] for r in one_col(spark, ["U.S...", "...", None, "U.S. ", "United States."])
           .select(strip_trailing("v", ".")).collect()]
    assert got == ["U.S", "", None, "U.S. ", "United States"]
    got = [r[0] for r in one_col(spark, ["xabab", "xabba"]).select(strip_trailing("v", "ab")).collect()]
    assert got == ["x", "xabba"]
    got = [r[0] for r in one_col(spark, ["a.*.*", "a.*"]).select(strip_trailing("v", ".*")).collect()]
    assert got == ["a", "a"]


def test_only_spaces_are_trimmed(spark):
    got = [r[0] for r in one_col(spark, [" a ", " a\t ", "   ", " a", None])
           .select(strip_spaces("v")).collect()]
    assert got == ["a", "a\t", "", " a", None]


@pytest.mark.parametrize("collation", [CI_AI, CI_AI_FOLDED])
def test_prefix_ignores_case_and_accents(spark, collation):
    df = one_col(spark, ["Café x", " cafe", "CAFE", "Café", "caf", None])
    got = [r[0] for r in df.filter(starts_with("v", "cafe", collation)).collect()]
    assert got == ["Café x", "CAFE", "Café"]


def test_folded_keys_group_like_the_collation(spark):
    # Made-up spellings: composed and decomposed accents, case, spaces.
    values = ["Café", "cafe", "Café", "CAFÉ", "café ", " cafe", "Ångström", "angstrom", "Öl", "ol"]
    df = one_col(spark, values)
    assert resolve_collation(df) == CI_AI_FOLDED
    by_fold = {tuple(sorted(r[1])) for r in df.groupBy(text_key("v", CI_AI_FOLDED))
               .agg(F.collect_list("v")).collect()}
    by_icu = {tuple(sorted(r[1])) for r in df.groupBy(text_key("v", CI_AI))
              .agg(F.collect_list("v")).collect()}
    assert by_fold == by_icu


def test_unfoldable_text_keeps_the_collation(spark):
    # 'ß' equals 'ss' under the collation but does not fold to it, so the fast path is refused.
    assert resolve_collation(one_col(spark, ["Straße", "strasse"])) == CI_AI
    assert resolve_collation(one_col(spark, ["a\u0001b"])) == CI_AI
    assert resolve_collation(one_col(spark, ["x"]), collation=BINARY) == BINARY
