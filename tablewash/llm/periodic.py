"""Finds stretches of a text that repeat themselves word by word, and drops the repeats.

A run is a stretch whose words come again and again after a fixed number of
words, its period, and which no neighbouring word continues.  One period of
every run is a Lyndon word, the smallest of its rotations, under the order of
the words or under the reverse one, and it is the longest Lyndon word that
starts there.  So a text has few candidates: the longest Lyndon word at each
place under both orders.  Sorting suffixes into groups by these words, from the
highest group down, gives their lengths in linear time.  Each candidate is then
stretched both ways as far as the words go on with its period.

Most text has no repeats, and only stretches covered by word sequences that
occur twice in their text are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.bytetext import mix, slices, text_bytes, words

RUNS = "array<struct<start: long, length: long, period: long>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(codes: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place; 0 at separators, the negative codes.

    No word reaches across a separator, and the first code must be one.  Places
    are grouped by the Lyndon word known so far.  The highest group is always
    complete: its words are appended to the waiting place before them, which
    moves up into a new group just above its old one.
    """
    kinds, group = np.unique(codes, return_inverse=True)
    barriers = int(np.searchsorted(kinds, 0))
    order = np.argsort(group, kind="stable")
    members = [part.tolist() for part in np.split(order, np.searchsorted(group[order], np.arange(1, len(kinds))))]
    group = group.tolist()
    lower, upper = list(range(-1, len(kinds) - 1)), list(range(1, len(kinds) + 1))
    before, after = list(range(-1, len(codes) - 1)), list(range(1, len(codes) + 1))
    before.append(len(codes) - 1)
    group.append(-1)
    lengths = [0] * len(codes)
    top = len(kinds) - 1
    upper[top] = -1
    while top >= barriers:
        moves = []
        for place in members[top]:
            if group[place] != top:
                continue
            end = after[place]
            lengths[place] = end - place
            ahead = before[place]
            if group[ahead] == top:
                continue
            # A chain of equal words follows one waiting place; all of them are appended to it.
            times = 1
            while group[end] == top:
                end = after[end]
                times += 1
            after[ahead], before[end] = end, ahead
            if group[ahead] >= barriers:
                moves.append((-times, group[ahead], ahead))
        moves.sort()
        last = None
        for times, old, place in moves:
            if (times, old) != last:
                last, new = (times, old), len(members)
                members.append([])
                lower.append(old)
                upper.append(upper[old])
                lower[upper[old]] = upper[old] = new
            group[place] = new
            members[new].append(place)
        top = lower[top]
    return np.array(lengths, dtype=np.int64)


class _Common:
    """How far the words at two places agree, from numbers for all stretches whose lengths are powers of two."""

    def __init__(self, codes: np.ndarray, longest: int):
        self.levels = [np.unique(codes, return_inverse=True)[1].astype(np.int64)]
        while 2 ** len(self.levels) <= longest:
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            pairs = last[:-half] * (last.max() + 1) + last[half:]
            self.levels.append(np.unique(pairs, return_inverse=True)[1].astype(np.int64))

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal words from a and b on, for a < b."""
        found = np.zeros(len(a), dtype=np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            level = self.levels[k]
            fits = np.flatnonzero(b + found < len(level))
            fits = fits[level[a[fits] + found[fits]] == level[b[fits] + found[fits]]]
            found[fits] += 1 << k
        return found

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal words just before a and b, for a < b."""
        found = np.zeros(len(a), dtype=np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            level, size = self.levels[k], 1 << k
            fits = np.flatnonzero(a - found >= size)
            fits = fits[level[a[fits] - found[fits] - size] == level[b[fits] - found[fits] - size]]
            found[fits] += size
        return found


def runs_of(codes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run between the separators, which are distinct negative codes."""
    barriers = np.flatnonzero(codes < 0)
    common = _Common(codes, int(np.diff(np.append(barriers, len(codes))).max()))
    found = []
    for ordered in (codes, np.where(codes < 0, codes, codes.max() - codes)):
        periods = lyndon_lengths(ordered)
        places = np.flatnonzero(periods)
        periods = periods[places]
        # A word that nothing follows in its stretch can still have repeats before it.
        inside = places + periods < len(codes)
        onward = np.zeros(len(places), dtype=np.int64)
        onward[inside] = common.after(places[inside], places[inside] + periods[inside])
        back = common.before(places, places + periods)
        lengths = back + periods + onward
        kept = lengths >= np.maximum(min_words, 2 * periods)
        found.append(np.stack([places - back, periods, lengths], axis=1)[kept])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[:, 0], runs[:, 2], runs[:, 1]


def _word_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The same number for equal words, and only for these."""
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    edge = np.zeros(len(data) + 1, dtype=np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    solid = data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
    column = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(solid)])
    return column.dictionary_encode().indices.to_numpy().astype(np.int64)


def _covered(codes: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a sequence of ``size`` words that their row has twice.

    In a run of at least 2 * size words, or of two periods if that is more, the
    words from the start to one period before the end come again a period later.
    Those are ``size`` words or more, so both sets of them are covered, and
    together they are the whole run.
    """
    covered = np.zeros(len(codes), dtype=bool)
    if len(codes) <= size:
        return covered
    grams = np.zeros(len(codes) - size + 1, dtype=np.uint64)
    numbers = mix(codes.astype(np.uint64) + np.uint64(1))
    for k in range(size):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + numbers[k:k + len(grams)]
    within = np.flatnonzero(rows[size - 1:] == rows[:len(grams)])
    keys = mix(grams[within] + mix(rows[within].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    order = within[order]
    edge = np.zeros(len(codes) + 1, dtype=np.int64)
    for found in (order[1:][same], order[:-1][same]):
        np.add.at(edge, found, 1)
        np.add.at(edge, found + size, -1)
    return np.cumsum(edge)[:-1] > 0


def _search(codes: np.ndarray, rows: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run; starts are places in ``codes``, and runs lie within a row."""
    places = np.flatnonzero(_covered(codes, rows, (min_words + 1) // 2))
    if not len(places):
        return places, places, places
    new = np.ones(len(places), dtype=bool)
    new[1:] = (np.diff(places) > 1) | (np.diff(rows[places]) > 0)
    heads = np.flatnonzero(new)
    marked = np.insert(codes[places], heads, -1 - np.arange(len(heads)))
    starts, lengths, periods = runs_of(marked, min_words)
    return np.insert(places, heads, -1)[starts], lengths, periods


def _strip(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    """The given words of each row joined by single spaces."""
    # The byte before a word that isn't the first of its row is white space.
    first = np.ones(len(rows), dtype=bool)
    first[1:] = rows[1:] != rows[:-1]
    lead = starts - ~first
    edge = np.zeros(len(data) + 1, dtype=np.int8)
    edge[lead] += 1
    edge[ends] -= 1
    kept = np.cumsum(edge[:-1], dtype=np.int8) > 0
    joined = data.copy()
    joined[lead[~first]] = 32
    sizes = np.bincount(rows, weights=ends - lead, minlength=n).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(bounds), pa.py_buffer(joined[kept])]).cast(pa.string())


def collapse_runs(documents: DataFrame, min_words: int = 12, carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Finds the runs of words in each text and drops what repeats their first period.

    Words are parted by ASCII white space and numbered from 0.  A run has its
    smallest period, at least two periods and at least ``min_words`` words.
    Returns ``row``, a struct of the ``carried`` columns; ``runs``, each with
    ``start``, ``length`` and ``period`` in words, by start and then period; and
    ``collapsed``, the words that lie in no run after its first period, joined
    by single spaces.

    A null or empty text has no runs and collapses to an empty one.  Texts are
    searched whole, each on its own, so repeated rows give equal results.
    Columns that aren't named aren't read, and carried ones may have any name.
    An empty table gives an empty result.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            data, bounds = text_bytes(part.column(1))
            starts, ends, rows = words(data, bounds)
            at, lengths, periods = _search(_word_numbers(data, starts, ends), rows, min_words)
            edge = np.zeros(len(rows) + 1, dtype=np.int64)
            np.add.at(edge, at + periods, 1)
            np.add.at(edge, at + lengths, -1)
            kept = np.cumsum(edge)[:-1] == 0
            first = np.searchsorted(rows, np.arange(len(part) + 1))
            runs = pa.StructArray.from_arrays([pa.array(at - first[rows[at]]), pa.array(lengths), pa.array(periods)], fields=list(_RUN))
            cuts = np.searchsorted(at, first).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(cuts), runs),
                 _strip(data, starts[kept], ends[kept], rows[kept], len(part))], names=["row", "runs", "collapsed"])

    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"), "text")
    return rows.mapInArrow(collapse, f"row {dict(rows.dtypes)['row']}, runs {RUNS}, collapsed string")
