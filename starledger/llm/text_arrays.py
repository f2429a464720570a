"""Vectorised views of a column of texts: UTF-8 bytes, words and word hashes as numpy arrays.

Spark hands a task its rows as Arrow batches. These helpers cut a batch into slices of about a
megabyte (a longer text gets a slice of its own), so that the memory of a task depends on
its longest text and not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# The white space of ASCII: space, and tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each 64-bit value; every seed gives another function."""
    x = x ^ _U64((seed * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) & (2**64 - 1))
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def byte_codes(lower_ascii: bool = False) -> np.ndarray:
    """A random 64-bit code for each byte; optionally A-Z share the codes of a-z."""
    codes = mixed(np.arange(1, 257, dtype=_U64), 77)
    if lower_ascii:
        codes[65:91] = codes[97:123]
    return codes


EXACT_CODES = byte_codes()
LOWER_CODES = byte_codes(lower_ascii=True)


def utf8_slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, bytes, offsets); null counts as empty.

    ``offsets`` has one entry more than the slice has rows and starts at 0.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of True that do not cross a text's end: (starts, ends, text of each run)."""
    if not len(inside):
        return (np.zeros(0, np.int64),) * 3
    cut = np.zeros(len(inside) + 1, bool)
    cut[offsets] = True
    before = np.empty(len(inside), bool)
    before[0], before[1:] = True, ~inside[:-1]
    starts = np.flatnonzero(inside & (before | cut[:-1]))
    after = np.empty(len(inside), bool)
    after[-1], after[:-1] = True, ~inside[1:]
    ends = np.flatnonzero(inside & (after | cut[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


class RollingHash:
    """Hashes of any ranges of one slice, from prefix sums of position-weighted codes."""

    _powers = np.ones(1, _U64)
    _inverses = np.ones(1, _U64)

    @classmethod
    def _tables(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls._powers) < n:
            size = max(n, 2 * len(cls._powers), SLICE_BYTES + 1)
            for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
                table = np.full(size, _U64(base), _U64)
                table[0] = 1
                setattr(cls, name, np.multiply.accumulate(table))
        return cls._powers, cls._inverses

    def __init__(self, codes: np.ndarray):
        powers, self._inverse = self._tables(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, _U64)
        np.cumsum(codes * powers[:len(codes)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse[starts]


def word_hashes(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = EXACT_CODES) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words (runs without ASCII white space) and the text each is in."""
    starts, ends, owner = runs(~SPACE[data], offsets)
    return mixed(RollingHash(codes[data]).of(starts, ends) + (ends - starts).astype(_U64)), owner
