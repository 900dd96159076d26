"""Remove word passages that already stand in an earlier document.

A window is a run of consecutive words. A first pass sketches how often each
window occurs; a second groups exactly those estimated to repeat. Within a
task, only the earliest document of each window goes on to the grouping, so
a passage that a third of all documents share stays a small group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langmood.llm import words
from langmood.llm.expressions import map_batches, share_package
from langmood.llm.repeats import repeat_filter

WINDOW_WORDS = 13
_WINDOWS_AT_ONCE = 1_000_000
_WINDOWS_IN_GROUP = 2_000_000
_LAST = (1 << 63) - 1
#: One window that may repeat: two hashes, its document's rank and row, its first word.
_ENTRY = np.dtype([("key", "<u8"), ("check", "<u4"), ("doc", "<i8"), ("row", "<i8"), ("at", "<i4")])


def _packed(entries: np.ndarray) -> bytes:
    """Entries column by column, which compresses well."""
    return b"".join(entries[name].tobytes() for name in _ENTRY.names)


def _unpacked(blobs: list[bytes]) -> np.ndarray:
    out, at = np.empty(sum(map(len, blobs)) // _ENTRY.itemsize, _ENTRY), 0
    for blob in blobs:
        count, start = len(blob) // _ENTRY.itemsize, 0
        for name in _ENTRY.names:
            out[name][at : at + count] = np.frombuffer(blob, _ENTRY[name], count, start)
            start += count * _ENTRY[name].itemsize
        at += count
    return out


def _windows(column: pa.Array, size: int) -> Iterator[tuple[int, words.Words, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, words, window starts, texts, hashes) for runs of a text column."""
    for row, _, data, offsets in words.text_slices(column):
        found = words.find_words(data, offsets)
        starts, texts = words.texts_of_windows(found, size)
        yield row, found, starts, texts, words.window_hashes(found.hashes, size)[starts]


def _earliest(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries sorted by window and document; which of them have an earlier document."""
    entries = entries[np.lexsort((entries["doc"], entries["check"], entries["key"]))]
    new = np.append(True, (entries["key"][1:] != entries["key"][:-1]) | (entries["check"][1:] != entries["check"][:-1]))[: len(entries)]
    first = entries["doc"][new][np.cumsum(new) - 1]
    return entries, entries["doc"] > first


def _by_row(entries: np.ndarray) -> pa.RecordBatch:
    """The windows' first words, listed for each document row."""
    entries = entries[np.lexsort((entries["row"], entries["doc"]))]
    new = np.flatnonzero(np.append(True, (entries["row"][1:] != entries["row"][:-1]) | (entries["doc"][1:] != entries["doc"][:-1]))[: len(entries)])
    starts = pa.ListArray.from_arrays(pa.array(np.append(new, len(entries)), pa.int32()), pa.array(entries["at"]))
    return pa.record_batch([pa.array(entries["doc"][new]), pa.array(entries["row"][new]), starts], ["doc", "row", "starts"])


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """First words (``starts``) of each document's windows that an earlier one has.

    ``docs`` has ``doc`` (the rank), ``row`` (telling apart rows that share a
    rank) and ``text``.
    """
    expected = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6
    load = repeat_filter(docs.select("text"), lambda batch: (found[-1] for found in _windows(batch["text"], size)), expected)
    groups = max(64, expected // _WINDOWS_IN_GROUP)

    def collect(entries: np.ndarray) -> pa.RecordBatch:
        """Rows for the groups: windows to compare, and those settled here."""
        entries, later = _earliest(entries)
        settled, entries = entries[later], entries[~later]
        group = (entries["key"] % np.uint64(groups)).astype(np.int64)
        order = np.lexsort((entries["row"], group))
        parts = np.split(entries[order], np.searchsorted(group[order], np.arange(1, groups)))
        columns = [[_packed(x) for x in some] for some in (parts, np.array_split(np.sort(settled, order="row"), groups))]
        return pa.record_batch([pa.array(np.arange(groups)), *(pa.array(c, pa.binary()) for c in columns)], ["group", "open", "settled"])

    def candidates(batches):
        may_repeat = load()

        def entries():
            for batch in batches:
                ranks, rows = batch["doc"].to_numpy(), batch["row"].to_numpy()
                for row, found, starts, texts, keys in _windows(batch["text"], size):
                    some = may_repeat(keys)
                    out = np.empty(int(some.sum()), _ENTRY)
                    texts, starts = texts[some], starts[some]
                    out["key"], out["check"] = keys[some], words.window_hashes(found.hashes, size, seed=1)[starts] >> np.uint64(32)
                    out["doc"], out["row"], out["at"] = ranks[row + texts], rows[row + texts], starts - found.first[texts]
                    yield out

        waiting, count = [], 0
        for some in entries():
            waiting.append(some)
            count += len(some)
            if count >= _WINDOWS_AT_ONCE:
                yield collect(np.concatenate(waiting))
                waiting, count = [], 0
        if count:
            yield collect(np.concatenate(waiting))

    def compare(group: pa.Table) -> pa.Table:
        entries, later = _earliest(_unpacked(group["open"].to_pylist()))
        return pa.Table.from_batches([_by_row(np.concatenate([entries[later], _unpacked(group["settled"].to_pylist())]))])

    share_package(docs.sparkSession)
    found = map_batches(docs, candidates, "group long, open binary, settled binary")
    found = found.groupBy("group").applyInArrow(compare, "doc long, row long, starts array<int>")
    return found.groupBy("doc", "row").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def remove_repeats(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``text`` that is left.

    A word goes if a window over it also starts in a document with a smaller
    ``doc_id``; windows are judged on the input. Kept words are joined by one
    space. Null text has no words. A null id ranks after all others; rows that
    share an id don't count as earlier than each other.
    """
    text, doc = F.col("text").cast("string"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))
    docs = docs.select("doc_id", doc.alias("doc"), F.xxhash64(text).alias("row"), text.alias("text"))

    def keep(batches):
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, starts in zip(batch["text"], batch["starts"], strict=True):
                found = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                counts.append(len(found))
                if starts.is_valid:
                    edges = np.bincount(starts.values.to_numpy(), minlength=len(found) + 1)
                    ends = np.zeros(len(edges) + size, np.int64)
                    ends[size : size + len(edges)] = edges
                    left = np.cumsum(edges - ends[: len(edges)])[: len(found)] == 0
                    found = [word for word, stays in zip(found, left.tolist(), strict=True) if stays]
                removed.append(counts[-1] - len(found))
                texts.append(b" ".join(found))
            yield pa.record_batch([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    joined = docs.join(repeated_windows(docs.select("doc", "row", "text"), size), ["doc", "row"], "left")
    return map_batches(joined.select(F.col("doc_id").cast("long"), "text", "starts"), keep, "doc_id long, n_words long, n_removed long, text string")


def deduplicated_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document, as counts and the SHA-256 of its text."""
    left = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
