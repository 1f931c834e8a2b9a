"""Name matching against all pairs of made-up names, and delivery estimates against exact counts."""

import os

import numpy as np
from tablewash.plans.outlets import match_outlet_companies
from tablewash.sources.layoffs import REPORT_NAMES

EXACT_OVERLAP_SQL = f"""
WITH d AS (SELECT DISTINCT date_trunc('month', received_at)::DATE AS month, {", ".join(REPORT_NAMES)} FROM layoff_batches),
k AS (SELECT d.*, EXISTS (SELECT 1 FROM layoffs l WHERE {" AND ".join(f"l.{c} IS NOT DISTINCT FROM d.{c}" for c in REPORT_NAMES)}) AS known
      FROM d),
m AS (SELECT DISTINCT month FROM d),
s AS (SELECT DISTINCT a.month AS first_month, b.month AS last_month, k.* EXCLUDE (month)
      FROM m a JOIN m b ON a.month <= b.month JOIN k ON k.month BETWEEN a.month AND b.month)
SELECT first_month, last_month, count(*), count(*) FILTER (WHERE known) FROM s GROUP BY ALL
"""


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_names_match_a_comparison_of_all_pairs(spark):
    """Made-up names of all lengths, with up to three slips; lengths 28 to 33 lie where the ways of searching meet."""
    draw = np.random.default_rng(5)
    letters = list("abc1é")
    known = ["".join(draw.choice(letters, n)) for n in [1, 5, 7, 8, 9, 12, *range(26, 36), 70, 400] for _ in range(4)]
    written = []
    for name in known:
        for slips in range(4):
            text = list(name)
            for _ in range(slips):
                at, kind = draw.integers(0, len(text) + 1), draw.integers(0, 3)
                text[at:at + (kind > 0)] = [] if kind == 1 else [str(draw.choice(letters))]
            written.append("".join(text))
    raw = spark.createDataFrame([(k,) for k in [*known, None, "", "--"]], "company string")
    told = spark.createDataFrame([*enumerate([*written, None, " . "]), (0, written[0])], "report_id long, company string")
    plain = lambda names: {n.replace("é", "e") for n in names} - {""}
    companies, expected = plain(known), {}
    for name in plain(written):
        near = [(_edits(name, c), c) for c in companies if c == name or min(len(c), len(name)) >= 8 and abs(len(c) - len(name)) < 3]
        near = sorted(p for p in near if p[0] <= 2)
        expected[name] = (near[0][1], near[0][0], sum(e == near[0][0] for e, _ in near)) if near else (None, None, 0)
    found = {r.outlet_key: (r.company_key, r.edits, r.n_nearest) for r in match_outlet_companies(raw, told).collect()}
    assert found == expected
    assert match_outlet_companies(raw, told.limit(0)).count() == 0
