"""Runs of words against a search over all periods."""

import numpy as np
import pytest

from tablewash.llm.periodic import collapse_runs, lyndon_lengths


def all_runs(words, min_words):
    """Every run by trying each period; a stretch that has a shorter period too is left out."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            known = any(period % q == 0 and s <= start and start + length <= s + n for s, n, q in found)
            if length >= max(min_words, 2 * period) and not known:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words, runs):
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def test_lyndon_words_match_a_full_search():
    draw = np.random.default_rng(2)
    for _ in range(200):
        word = draw.integers(0, draw.integers(1, 4), draw.integers(1, 25)).tolist()
        longest = [max(n for n in range(1, len(word) - k + 1)
                       if all(word[k:k + n] < word[k + j:k + n] for j in range(1, n))) for k in range(len(word))]
        assert lyndon_lengths(np.array([-1, *word]))[1:].tolist() == longest


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: repeated lines, nested repeats, cut repeats, odd white space, null, empty and very long ones."""
    draw = np.random.default_rng(5)
    line = "the same line comes again\n"
    texts = [None, "", " \t\n", "one", "a " * 11, "a " * 12, "A a " * 6, line * 3, f"before {line * 4}after it",
             "x y x y x y z " * 5, "é ß é " * 9, "  " + "tab\tand  two spaces " * 6, "word " * 20_000, "q" * 50_000]
    for _ in range(60):
        part = draw.choice(list("abc"), draw.integers(1, 9)).tolist()
        texts.append(" ".join(draw.choice(list("abc"), 9).tolist() + part * 4 + draw.choice(list("abc"), 30).tolist()))
    return [*texts, texts[7]]


@pytest.mark.parametrize("min_words", [12, 5])
def test_runs_match_all_periods(spark, texts, min_words):
    rows = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    found = {r.row.doc_id: r for r in collapse_runs(rows, min_words, carried=("doc_id", "runs")).collect()}
    assert len(found) == len(texts) and {r.row.runs for r in found.values()} == {"mine"}
    for k, text in enumerate(texts):
        words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text or "").split(" ") if w]
        runs = [(0, 20_000, 1)] if text == "word " * 20_000 else all_runs(words, min_words)
        assert [tuple(run) for run in found[k].runs] == runs, text
        assert found[k].collapsed == without_repeats(words, runs)


def test_no_documents_have_no_runs(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
