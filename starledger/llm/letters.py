"""Texts as arrays of code points, with their runs of letters and scripts."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from starledger.llm.text_arrays import runs, utf8_slices

# First code point of each script's main block, in order; what lies between is "Other".
SCRIPT_RANGES = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0780, "Other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Other"),
    (0x0B80, "Tamil"), (0x0C00, "Other"), (0x0E00, "Thai"), (0x0E80, "Other"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, "Other"), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x2000, "Other"), (0x3040, "Kana"), (0x3100, "Other"), (0x3400, "Han"), (0xA000, "Other"),
    (0xAC00, "Hangul"), (0xD7B0, "Other"), (0xF900, "Han"), (0xFB00, "Other"), (0x20000, "Han"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})


@cache
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@cache
def lower_table() -> np.ndarray:
    """The lower-case form of each code point that has a single one, else the code point itself."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for i in range(0x1E944):
        if len(low := chr(i).lower()) == 1:
            table[i] = ord(low)
    return table


def script_of(points: np.ndarray) -> np.ndarray:
    """The index in ``SCRIPTS`` of each code point."""
    names = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])
    return names[np.searchsorted([first for first, _ in SCRIPT_RANGES], points, side="right") - 1]


def letter_slices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice: lower-cased code points, text offsets, and the letter runs (starts, ends, text)."""
    for _, data, offsets in utf8_slices(column):
        lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        offsets = lead[offsets]
        yield lower_table()[points], offsets, *runs(letter_table()[points], offsets)
