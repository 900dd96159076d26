"""Runs of bytes that a given set of separators cuts out of Arrow text columns."""

from __future__ import annotations

import numpy as np

from langmood.llm.words import Words, range_hashes


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes within the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


def find_runs(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    """Maximal runs without a separator in each text; A-Z hash like a-z.

    ``offsets`` cuts ``data`` into texts; no run goes over a text's end.
    """
    solid = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(separators[data], out=solid[1:-1])
    begins, stops = solid[1:] & ~solid[:-1], solid[:-1] & ~solid[1:]
    joints = offsets[1:-1]
    joints = joints[solid[joints] & solid[joints + 1]]
    begins[joints] = stops[joints] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(starts, ends, range_hashes(data, starts, ends, lower=True), np.searchsorted(starts, offsets))


def text_of_runs(found: Words) -> np.ndarray:
    """The text that each run lies in."""
    return np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
