"""Pack documents' tokens into training sequences by harmonic classes.

A document of more than capacity / (k + 1) and at most capacity / k tokens is
of class k, and a sequence takes exactly k documents of that class, whole.
Every task fills its own sequences: nothing is shuffled. What such a sequence
has left is filled with the shortest documents and the ends of those longer
than a sequence: whole ones where they fit, then a cut one. At a task's end,
the last sequences are closed at power-of-two lengths. There is no padding.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langmood.llm.expressions import map_batches
from langmood.llm.tokens import PieceEncoder, encode_column, tokenizer_file

CAPACITY = 4096
#: Documents shorter than ``CAPACITY / CLASSES`` fill gaps.
CLASSES = 64
_FIELDS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
_ROWS_AT_ONCE = 20_000
_TOKENS_AT_ONCE = 4_000_000
#: Sequences that may wait for something to fill their gaps.
_WAITING = 256


class _Sequences:
    """The sequences that one task fills."""

    def __init__(self, capacity: int, classes: int, first_id: int, with_ids: bool):
        self.capacity, self.next_id, self.with_ids = capacity, first_id, with_ids
        self.classes = {k: [] for k in range(1, classes + 1)}
        self.waiting = []  # (documents, gap) of sequences that have all documents of their class
        self.filler, self.filler_tokens, self.fillers = [], 0, 0  # sorted by length
        self.rows, self.placed = [], 0

    def _fill_later(self, piece: tuple) -> None:
        self.fillers += 1
        insort(self.filler, (len(piece[2]), self.fillers, piece))
        self.filler_tokens += len(piece[2])

    def _close(self, pieces: list, gap: int) -> None:
        """Write a sequence, with its gap filled. Always cutting the longest filler leaves most others whole."""
        self.filler_tokens -= gap
        while gap:
            fits = bisect_right(self.filler, (gap, math.inf))
            length, number, piece = self.filler.pop(fits - 1)
            if length > gap:
                doc, start, ids, doc_tokens = piece
                insort(self.filler, (length - gap, number, (doc, start + gap, ids[gap:], doc_tokens)))
                piece = (doc, start, ids[:gap], doc_tokens)
            pieces.append(piece)
            gap -= len(piece[2])
        offset = 0
        for doc, start, ids, doc_tokens in pieces:
            self.rows.append((doc, start, len(ids), zlib.crc32(ids), doc_tokens, self.next_id, offset, *([ids] if self.with_ids else [])))
            offset += len(ids)
        self.placed += offset
        self.next_id += 1

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        start, count = 0, len(ids)
        while count - start > self.capacity:
            self._close([(doc, start, ids[start : start + self.capacity], count)], 0)
            start += self.capacity
        rest = (doc, start, ids[start:].copy(), count)  # a view would keep all ids around it in memory
        same = self.classes.get(self.capacity // (count - start))
        if start or same is None:
            self._fill_later(rest)
        else:
            same.append(rest)
            if len(same) == self.capacity // count:
                self.waiting.append((same[:], self.capacity - sum(len(piece[2]) for piece in same)))
                same.clear()
        while self.waiting and self.filler_tokens >= self.waiting[-1][1]:
            self._close(*self.waiting.pop())
        if len(self.waiting) > _WAITING:  # the documents of one fill the gaps of others
            for piece in self.waiting.pop()[0]:
                self._fill_later(piece)
        while self.filler_tokens > 16 * self.capacity:
            self._close([], self.capacity)

    def finish(self) -> None:
        for pieces in (*self.classes.values(), *(pieces for pieces, _ in self.waiting)):
            for piece in pieces:
                self._fill_later(piece)
        while self.filler_tokens >= self.capacity:
            self._close([], self.capacity)
        for bit in reversed(range(self.filler_tokens.bit_length())):
            if self.filler_tokens >> bit & 1:
                self._close([], 1 << bit)

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True))
        self.rows, self.placed = [], 0
        arrays = [pa.array(c, pa.int64()) for c in columns[: len(_FIELDS)]]
        for ids in columns[len(_FIELDS) :]:
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            arrays.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32))))
        return pa.record_batch(arrays, [*_FIELDS, "ids"][: len(arrays)])


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = CAPACITY, classes: int = CLASSES, with_ids: bool = True) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    A document's tokens are those of its ``text`` (null: none) and ``end_id``.
    ``capacity`` is a power of two. Repeated rows are packed each, a null
    ``doc_id`` stays null, other columns are ignored; an empty table gives no
    rows. ``ids`` are the piece's tokens; without ``with_ids`` only their
    length and CRC are given.
    """
    if capacity & (capacity - 1) or not 0 < classes <= capacity:
        raise ValueError("capacity must be a power of two and no less than classes")
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def fill(batches):
        sequences = _Sequences(capacity, classes, TaskContext.get().partitionId() << 40, with_ids)
        for batch in batches:
            for row, end, ids, offsets in encode_column(PieceEncoder.load(tokenizer.value), batch["text"]):
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                ends = (offsets + np.arange(len(offsets))).tolist()
                for k, doc in enumerate(batch["doc_id"][row:end].to_pylist()):
                    sequences.add(doc, ids[ends[k] : ends[k + 1]])
                if len(sequences.rows) > _ROWS_AT_ONCE or sequences.placed > _TOKENS_AT_ONCE:
                    yield sequences.batch()
        sequences.finish()
        if sequences.rows:
            yield sequences.batch()

    schema = ", ".join(f"`{name}` long" for name in _FIELDS) + (", ids array<int>" if with_ids else "")
    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), fill, schema)


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens; ids as digests."""
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"), with_ids=False)
