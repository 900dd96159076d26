"""Words of whole Arrow text columns as numpy arrays, without Python strings.

A word is a run of bytes other than ASCII white space, so a column's words
are found and hashed with a few passes over its UTF-8 buffer. Hashes depend
only on the word's bytes: equal on every worker and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at a time; working arrays take about 40 times this.
SLICE_BYTES = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C13)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C13, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUES = np.random.Generator(np.random.PCG64(2024)).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]
_powers = {}


class Words(NamedTuple):
    """Words of several texts: byte ranges, hashes and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def of(self, text: int) -> slice:
        return slice(self.first[text], self.first[text + 1])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def text_slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) of runs of about ``most_bytes``.

    Null texts are empty. A text longer than ``most_bytes`` comes alone, whole.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash the bytes of each range; with ``lower``, A-Z count as a-z."""
    n = len(data)
    if len(_powers.get("up", ())) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _VALUES)[data] * _powers["up"][:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers["down"][starts])


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """All words of the texts that ``offsets`` cuts ``data`` into."""
    solid = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_SPACE[data], out=solid[1:-1])
    begins, stops = solid[1:] & ~solid[:-1], solid[:-1] & ~solid[1:]
    joints = offsets[1:-1]
    joints = joints[solid[joints] & solid[joints + 1]]  # a word on each side of a text's end
    begins[joints] = stops[joints] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(starts, ends, range_hashes(data, starts, ends, lower), np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash every run of ``size`` consecutive word hashes (order matters)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    factor = np.uint64(0xC2B2AE3D27D4EB4F + 2 * seed)
    total = np.full(count, seed, np.uint64)
    for k in range(size):
        total = total * factor + hashes[k : k + count]
    return mix(total)


def texts_of_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, texts) of the windows of ``size`` words that lie within one text."""
    lengths = np.maximum(np.diff(words.first) - size + 1, 0)
    texts = np.repeat(np.arange(len(lengths)), lengths)
    before = np.cumsum(lengths) - lengths
    return np.arange(len(texts)) - before[texts] + words.first[texts], texts
