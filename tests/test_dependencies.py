"""Columns that determine others, against counting every set of columns by itself."""

import collections
import os
from itertools import combinations

import pytest
from tablewash.jobs import inspect
from tablewash.operators.duplicates import drop_duplicate_rows
from tablewash.sources.layoffs import read_layoffs


def by_counting(rows, names, share=0.2):
    found = {}
    for size in (1, 2, 3):
        for part in combinations(range(len(names)), size):
            for other in set(range(len(names))) - set(part):
                if any((less, other) in found for k in range(1, size) for less in combinations(part, k)):
                    continue
                values = collections.defaultdict(collections.Counter)
                for row in rows:
                    values[tuple(row[i] for i in part)][row[other]] += 1
                deleted = len(rows) - sum(max(counts.values()) for counts in values.values())
                if deleted <= share * len(rows):
                    found[part, other] = deleted
    return {(",".join(names[i] for i in part), names[other], n) for (part, other), n in found.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dependencies_match_counting(spark, data_root, folder):
    import unicodedata
    folder = os.path.join(data_root, folder)
    table = drop_duplicate_rows(read_layoffs(spark, folder))
    fold = {}

    def key(v):
        if isinstance(v, str) and v not in fold:
            fold[v] = "".join(c for c in unicodedata.normalize("NFD", v) if not unicodedata.combining(c)).lower()
        return fold[v] if isinstance(v, str) else v

    rows = [tuple(map(key, row)) for row in table.collect()]
    assert {tuple(r) for r in inspect.column_dependencies(spark, folder).collect()} == by_counting(rows, table.columns)
