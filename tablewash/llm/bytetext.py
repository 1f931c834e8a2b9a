"""Whole Arrow text columns as byte arrays: word bounds and hashes without a Python loop per word.

Positions are byte offsets into the concatenated UTF-8 texts of one slice of
rows.  Hashes are polynomials over a random 64-bit code per byte value,
modulo 2^64, finished by a mixing step, so equal strings hash equally wherever
they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: Text whose hashes are gathered before they are counted or compared.
BLOCK_BYTES = 12 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def slices(batch: pa.RecordBatch, text: str = "text", most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch between rows so that each part holds about ``most_bytes`` of text, or one longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = total[start] - sizes[start]
        end = max(start + 1, int(np.searchsorted(total, before + most_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated UTF-8 bytes of a string column and the n + 1 row bounds; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if not len(column) or data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """base^0 .. base^(count - 1) modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, SLICE_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        known = _powers[base] = np.multiply.accumulate(known)
    return known[:count]


class Rolling:
    """Hashes of any substrings of a byte array after one pass over it."""

    def __init__(self, data: np.ndarray, ignore_case: bool = False):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((_LOWER_CODES if ignore_case else _CODES)[data] * powers(_MULTIPLIER, len(data)), out=self.sums[1:])
        self.back = powers(_INVERSE, len(data) + 1)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def all_of(self, length: int) -> np.ndarray:
        """The unmixed hash of the substring of ``length`` bytes at every position that has one."""
        return (self.sums[length:] - self.sums[:-length]) * self.back[:len(self.sums) - length]


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of bytes other than ASCII white space; words end with their row."""
    filled = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_SPACE[data], out=filled[1:-1])
    edges = filled[1:] != filled[:-1]
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    joined = np.unique(inner[filled[inner] & filled[inner + 1]])
    starts = np.flatnonzero(edges & filled[1:])
    ends = np.flatnonzero(edges & filled[:-1])
    if len(joined):
        starts, ends = np.sort(np.concatenate([starts, joined])), np.sort(np.concatenate([ends, joined]))
    return starts, ends, np.searchsorted(bounds, starts, side="right") - 1


def by_row(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The order that sorts by row and then by the leading bits of a 64-bit key, as many as the rows leave."""
    bits = np.uint64(int(rows.max(initial=0)).bit_length())
    if not bits:
        return np.argsort(keys)
    return np.argsort((rows.astype(np.uint64) << (np.uint64(64) - bits)) | (keys >> bits))


def shingles(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles, A-Z lower-cased: their rows and hashes, sorted by both.

    A row with fewer words, but at least one, has its whole word sequence as its only shingle.
    """
    starts, ends, rows = words(data, bounds)
    hashes = Rolling(data, ignore_case=True).hash(starts, ends)
    counts = np.bincount(rows, minlength=len(bounds) - 1)
    first = np.cumsum(counts) - counts
    place = np.arange(len(rows)) - first[rows]
    parts = np.minimum(counts, size)[rows]
    keep = np.flatnonzero(place + parts <= counts[rows])
    keep = keep[(counts[rows[keep]] >= size) | (place[keep] == 0)]
    joined = parts[keep].astype(np.uint64)
    for k in range(size):
        there = k < parts[keep]
        joined = np.where(there, joined * np.uint64(_MULTIPLIER) + hashes[np.minimum(keep + k, len(hashes) - 1)], joined)
        joined ^= joined >> np.uint64(29)
    joined, rows = mix(joined), rows[keep]
    order = by_row(rows, joined)
    joined, rows = joined[order], rows[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (joined[1:] != joined[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], joined[new]
