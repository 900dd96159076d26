"""Find benchmark items inside documents.

Every window of a document that is as long as an item gets a SimHash of its
word shingles. A multi-index of the items' fingerprints returns all items
within the radius: of eight 8-bit blocks, one must then differ in at most
two bits. Candidates are confirmed by exact shingle similarity, plain or
weighted: wording that many items share counts less in the second, so an
item is also found by what is its own.

Only windows that share a shingle with some item are looked at; others have
similarity zero. A document shorter than an item is compared as one window.
The benchmark is taken in blocks of bounded size, each against all
documents; where it is cut changes no result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langmood.llm import words
from langmood.llm.expressions import map_batches, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.75
#: Fingerprints of windows at that similarity differ in 11 of 64 bits on
#: average, with a deviation of 3; this is four deviations further.
RADIUS = 23
BLOCKS = 8
#: Shingles of the items that are compared with the documents at a time.
BLOCK_SHINGLES = 2_000_000
_WINDOWS_AT_ONCE = 20_000
_PAIRS_AT_ONCE = 20_000_000
_HIT_BITS = 22


def _signs(shingles: np.ndarray) -> np.ndarray:
    """Each shingle's 64 bits as -1 and 1."""
    return np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    """SimHashes as rows of eight bytes."""
    return np.packbits(sums > 0, axis=1)


class ItemIndex:
    """Benchmark items by their number of words; ``items`` are rows of ``_shingled_items``."""

    def __init__(self, items: list):
        self.item_ids, by_size = [item["item_id"] for item in items], {}
        for number, item in enumerate(items):
            by_size.setdefault(item["n_words"], []).append((number, np.array(item["shingles"], np.int64).view(np.uint64)))
        self.sizes = {size: [(item, Counter(s.tolist())) for item, s in some] for size, some in by_size.items()}
        self.weights = [{shingle % (1 << 64): 1.0 / texts for shingle, texts in item["shared"] or ()} for item in items]
        prints = {size: _fingerprints(np.stack([_signs(s).sum(axis=0) for _, s in some])) for size, some in by_size.items()}
        differing = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))
        # near[size][block, value, item]: the item's block differs little from the value
        self.near = {size: np.stack([differing[:, p[:, b]] <= RADIUS // BLOCKS for b in range(BLOCKS)]) for size, p in prints.items()}
        self.prints = prints
        self.hits = {}  # for each shingle width, whether an item may have a shingle
        self.shingles = {size: np.unique(np.concatenate([s for _, s in some])) for size, some in by_size.items()}
        self.all_shingles = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.shingles.values()]))
        for size, own in self.shingles.items():
            table = self.hits.setdefault(min(SHINGLE_WORDS, size), np.zeros(1 << _HIT_BITS, dtype=bool))
            table[own >> np.uint64(64 - _HIT_BITS)] = True

    def similarity(self, number: int, item: Counter, window: np.ndarray) -> float:
        """Jaccard of shingle bags: the larger of the plain one and the one in
        which an item's shingle that k different items have weighs 1 / k."""
        other, weights = Counter(window.tolist()), self.weights[number]

        def jaccard(weight) -> float:
            both = sum(weight(s) * min(n, other[s]) for s, n in item.items() if s in other)
            return both / (sum(weight(s) * n for s, n in item.items()) + sum(weight(s) * n for s, n in other.items()) - both)

        return max(jaccard(lambda s: 1), jaccard(lambda s: weights.get(s, 1.0)))

    def search(self, hashes: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """The best (similarity, first word, words) of each item found in one text."""
        best = {}
        for width, table in self.hits.items():
            shingles = words.window_hashes(hashes, width)
            hits = np.flatnonzero(table[shingles >> np.uint64(64 - _HIT_BITS)])
            for size, own in self.shingles.items() if len(hits) else ():
                if min(SHINGLE_WORDS, size) == width and len(shingles) >= SIMILARITY * (size - width + 1):
                    if len(exact := hits[np.isin(shingles[hits], own)]):
                        self._search_size(size, width, shingles, exact, best)
        return best

    def _search_size(self, size, width, shingles, hits, best) -> None:
        span = min(size - width + 1, len(shingles))  # a text shorter than the item is one window
        edges = np.zeros(len(shingles) + 1, np.int64)
        np.add.at(edges, np.maximum(hits - span + 1, 0), 1)
        np.add.at(edges, hits + 1, -1)
        starts = np.flatnonzero(np.cumsum(edges)[: len(shingles) - span + 1])
        step = max(1, min(_WINDOWS_AT_ONCE, _PAIRS_AT_ONCE // len(self.sizes[size])))
        for first in range(0, len(starts), step):
            some = starts[first : first + step]
            used = np.unique((some[:, None] + np.arange(span)).reshape(-1))
            sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(_signs(shingles[used]), axis=0, dtype=np.int32)])
            at = np.searchsorted(used, some)
            prints = _fingerprints(sums[at + span] - sums[at])
            near = np.zeros((len(some), len(self.sizes[size])), dtype=bool)
            for block in range(BLOCKS):
                near |= self.near[size][block, prints[:, block]]
            for k, item in zip(*np.nonzero(near), strict=True):
                if np.bitwise_count(prints[k] ^ self.prints[size][item]).sum() > RADIUS:
                    continue
                number, counts = self.sizes[size][item]
                start = int(some[k])
                found = self.similarity(number, counts, shingles[start : start + span])
                if found >= SIMILARITY and found > best.get(number, (0,))[0]:
                    best[number] = (found, start, span + width - 1)


def _shingled_items(benchmark: DataFrame) -> DataFrame:
    """Items that have words: ``item_id``, ``n_words``, ``shingles`` in order, and
    ``shared``, those of them that several different items have, with the number of these."""

    def shingle(batches):
        for batch in batches:
            ids, sizes, shingles = [], [], []
            for row, end, data, offsets in words.text_slices(batch["text"]):
                found = words.find_words(data, offsets, lower=True)
                for k in range(end - row):
                    if len(own := found.hashes[found.of(k)]):
                        ids.append(batch["item_id"][row + k].as_py())
                        sizes.append(len(own))
                        shingles.append(words.window_hashes(own, min(SHINGLE_WORDS, len(own))).view(np.int64))
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(shingles, pa.list_(pa.int64()))], ["item_id", "n_words", "shingles"])

    texts = benchmark.selectExpr("cast(item_id as long) item_id", "cast(text as string) text")
    items = stored(map_batches(texts, shingle, "item_id long, n_words long, shingles array<long>"), "benchmark-items")
    items = items.withColumn("content", F.xxhash64("shingles"))
    own = items.select("content", F.explode("shingles").alias("shingle")).distinct()  # a repeated item counts once
    several = own.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    shared = own.join(several, "shingle").groupBy("content").agg(F.collect_list(F.struct("shingle", "texts")).alias("shared"))
    return items.join(shared, "content", "left").drop("content")


def _indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """The benchmark in blocks of about ``BLOCK_SHINGLES`` shingles."""
    items, size = [], 0
    for item in _shingled_items(benchmark).toLocalIterator():
        items.append(item)
        size += len(item["shingles"])
        if size >= BLOCK_SHINGLES:
            yield ItemIndex(items)
            items, size = [], 0
    if items:
        yield ItemIndex(items)


def _found_in(index: ItemIndex, column: pa.Array) -> Iterator[tuple[int, dict]]:
    """(row, items) of the texts that hold some item."""
    for row, end, data, offsets in words.text_slices(column):
        found = words.find_words(data, offsets, lower=True)
        may = np.zeros(len(found.hashes), dtype=bool)
        for width, table in index.hits.items():
            shingles = words.window_hashes(found.hashes, width)
            hits = np.flatnonzero(table[shingles >> np.uint64(64 - _HIT_BITS)])
            may[hits[np.isin(shingles[hits], index.all_shingles)]] = True
        texts = np.unique(np.searchsorted(found.first, np.flatnonzero(may), "right") - 1)
        for k in texts.tolist():
            if items := index.search(found.hashes[found.of(k)]):
                yield row + k, items


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it.

    ``start_word`` and ``n_words`` tell the most similar window. Words are
    compared in lower case (A-Z). Items without words match nothing; null
    texts hold nothing; every repeated row gives its own rows.
    """
    schema = "doc_id long, item_id long, similarity double, start_word long, n_words long"
    out = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches, shared=shared):
            index = shared.value
            for batch in batches:
                rows = [(batch["doc_id"][row].as_py(), index.item_ids[item], *best) for row, items in _found_in(index, batch["text"]) for item, best in sorted(items.items())]
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()), strict=True)], ["doc_id", "item_id", "similarity", "start_word", "n_words"])

        out = out.union(map_batches(docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text"), search, schema))
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, all columns unchanged.

    Items shorter than a shingle don't count: clean texts hold such phrases too.
    """
    for index in _indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches, shared=shared):
            for batch in batches:
                stays = np.ones(batch.num_rows, dtype=bool)
                found = _found_in(shared.value, batch["text"])
                stays[[row for row, items in found if any(size >= SHINGLE_WORDS for _, _, size in items.values())]] = False
                yield batch.filter(pa.array(stays))

        docs = map_batches(docs, clean, docs.schema)
    return docs


def corpus_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    return find_leaks(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark")))
