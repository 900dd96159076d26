"""A count-min filter of fixed size that tells which 64-bit keys may repeat.

Every task sketches its own keys: two rows of cells, each cell counting 0, 1
or "2 and more". Merged sketches never underestimate, so a key that occurs
twice anywhere always passes; of the others, few do. The merged filter lies
in the shared work folder, from which each Python worker reads it once. It
has at most ``2 * MOST_CELLS`` bits; beyond what that serves well, more
single keys pass, which costs time but changes no result.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset
import pyarrow.fs
from pyspark.sql import DataFrame

from langmood.llm.expressions import map_batches
from langmood.session import run_dir

CELLS_PER_KEY = 4
MOST_CELLS = 1 << 28
_BLOCK = 1 << 21  # cells that are merged together
_KEYS_AT_ONCE = 2_000_000


def _gaps(cells: np.ndarray) -> bytes:
    """Ascending cells as the steps between them, each a sum of bytes that ends below 255."""
    steps = np.diff(cells, prepend=0)
    lengths = steps // 255 + 1
    out = np.full(int(lengths.sum()), 255, np.uint8)
    out[np.cumsum(lengths) - 1] = steps % 255
    return out.tobytes()


def _cells(gaps: bytes) -> np.ndarray:
    steps = np.frombuffer(gaps, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps != 255]


def _cells_of(keys: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's cell in the two rows: its high and its low bits."""
    bits = cells.bit_length() - 1
    return (keys >> np.uint64(64 - bits)).astype(np.uint32), (keys & np.uint64(cells - 1)).astype(np.uint32)


def grouped(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate arrays until they hold ``size`` values."""
    waiting, count = [], 0
    for array in arrays:
        waiting.append(array)
        count += len(array)
        if count >= size:
            yield np.concatenate(waiting)
            waiting, count = [], 0
    if count:
        yield np.concatenate(waiting)


class RepeatFilter:
    """Whether keys may occur more than once."""

    def __init__(self, path: str, cells: int):
        filesystem, folder = pa.fs.FileSystem.from_uri(path)
        self.cells = cells
        self._bits = np.zeros((2, cells // 8), np.uint8)
        flat = self._bits.reshape(-1)
        for batch in pa.dataset.dataset(folder, filesystem=filesystem, format="parquet").to_batches(batch_size=16):
            for block, bits in zip(batch["block"].to_pylist(), batch["bits"], strict=True):
                part = np.frombuffer(bits.as_buffer(), np.uint8)
                flat[block * len(part) : (block + 1) * len(part)] = part

    @staticmethod
    @functools.lru_cache(maxsize=1)
    def load(path: str, cells: int) -> RepeatFilter:
        return RepeatFilter(path, cells)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), dtype=bool)
        for row, at in zip(self._bits, _cells_of(keys, self.cells), strict=True):
            found &= (row[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
        return found


def repeat_filter(df: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]], expected: int) -> Callable[[], RepeatFilter]:
    """Sketch the keys of all rows; returns what loads the filter in a worker.

    ``keys`` yields arrays of well-mixed hashes for a batch of ``df``;
    ``expected`` is about how many there are in all.
    """
    cells = min(MOST_CELLS, max(1 << 16, 1 << (CELLS_PER_KEY * expected).bit_length()))
    block = min(_BLOCK, cells)

    def sketch(batches):
        for found in grouped((k for batch in batches for k in keys(batch)), _KEYS_AT_ONCE):
            rows = []
            for row, at in enumerate(_cells_of(found, cells)):
                at = np.sort(at).astype(np.int64)
                again = np.unique(at[1:][at[1:] == at[:-1]])
                at = at[np.append(True, at[1:] != at[:-1])]
                for start in range(0, cells, block):
                    once, twice = (x[slice(*np.searchsorted(x, (start, start + block)))] - start for x in (at, again))
                    if len(once):
                        rows.append(((row * cells + start) // block, _gaps(once), _gaps(twice)))
            blocks, once, twice = zip(*rows, strict=True)
            yield pa.record_batch([pa.array(blocks, pa.int32()), pa.array(once, pa.binary()), pa.array(twice, pa.binary())], ["block", "once", "twice"])

    def merge(batches):
        current, once, twice = None, None, None
        result = lambda: pa.record_batch([pa.array([current], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())], ["block", "bits"])
        for batch in batches:
            for number, seen, again in zip(*(batch[c].to_pylist() for c in ("block", "once", "twice")), strict=True):
                if number != current:
                    if current is not None:
                        yield result()
                    current, once, twice = number, np.zeros(block, dtype=bool), np.zeros(block, dtype=bool)
                at = _cells(seen)
                twice[at[once[at]]] = True
                once[at] = True
                twice[_cells(again)] = True
        if current is not None:
            yield result()

    path = run_dir(df.sparkSession, "repeats")
    sketches = map_batches(df, sketch, "block int, once binary, twice binary").repartition("block").sortWithinPartitions("block")
    map_batches(sketches, merge, "block int, bits binary").write.parquet(path)
    return functools.partial(RepeatFilter.load, path, cells)
