"""Rank all documents for given items by the words they share.

A document is a vector of impacts: for each word, how much it speaks for the
document. An item is a vector of weights: for each word, how rare it is. The
score is their product. Document vectors are stored by length, longest first,
in buckets. The longest ones are searched first, which gives each item a score
to beat. A bucket is skipped for an item when even a vector of its greatest
length could not reach that score (Cauchy-Schwarz). Within a bucket, only
documents that hold one of the item's heaviest words are looked at, as long as
the other words' greatest impacts cannot make up for it. What is left is scored
exactly in integers.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from langmood.llm.expressions import map_batches, stored
from langmood.llm.runs import byte_set, find_runs, text_of_runs
from langmood.llm.words import text_slices

TOP = 50
#: Text of the items that are searched for together; each block of items reads the documents once.
BLOCK_BYTES = 20_000_000
#: Share of the documents, those with the longest vectors, that is searched first.
FIRST_SHARE = 0.02

_SEPARATORS = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
_VECTORS = "doc_id long, n long, terms array<int>, counts array<int>"
_LAST = (1 << 63) - 1
_SLACK = 1 + 1e-9  # keeps rounded bounds above the exact ones


class Query:
    """An item's words (places in the block's vocabulary) and their weights, heaviest first."""

    def __init__(self, number: int, terms: np.ndarray, weights: np.ndarray):
        order = np.argsort(-weights, kind="stable")
        self.number, self.terms, self.weights = number, terms[order], weights[order]
        self.norm = math.sqrt(float((weights.astype(float) ** 2).sum()))


def _item_terms(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The vocabulary of some items as sorted hashes, and each item's places in it."""
    column, found = pa.array(texts, pa.large_string()), []
    for _, _, data, offsets in text_slices(column):
        runs = find_runs(data, offsets, _SEPARATORS)
        found += [np.unique(runs.hashes[runs.of(text)]) for text in range(len(offsets) - 1)]
    vocabulary = np.unique(np.concatenate(found))
    return vocabulary, [np.searchsorted(vocabulary, hashes) for hashes in found]


def _count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """For each document with a word: ``n`` words in all, and how often it holds each of the vocabulary."""

    def count(batches):
        for batch in batches:
            for row, end, data, offsets in text_slices(batch["text"]):
                runs = find_runs(data, offsets, _SEPARATORS)
                words = np.diff(runs.first)
                at = np.minimum(np.searchsorted(vocabulary, runs.hashes), len(vocabulary) - 1)
                known = vocabulary[at] == runs.hashes
                pairs, counts = np.unique(text_of_runs(runs)[known] * len(vocabulary) + at[known], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(words) + 1) * len(vocabulary))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.astype(np.int32))) for values in (pairs % len(vocabulary), counts)]
                rows = pa.record_batch([batch["doc_id"][row:end], pa.array(words.astype(np.int64)), *lists], ["doc_id", "n", "terms", "counts"])
                yield rows.filter(pa.array(words > 0))

    return map_batches(docs, count, _VECTORS)


def _impacts(counted: DataFrame, documents: int, words: int) -> DataFrame:
    """Vectors of impacts with their length (``norm``)."""
    damping = F.expr(f"100 - 50 + (50 * n * {documents}L) DIV {words}L")
    impacts = F.transform("counts", lambda tf: F.call_function("div", F.lit(1_000_000_000).cast("long") * tf, 1000 * tf.cast("long") + 20 * F.col("m")))
    vectors = counted.where(F.size("terms") > 0).withColumn("m", damping).select("doc_id", "terms", impacts.alias("impacts"))
    squares = F.aggregate("impacts", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return vectors.withColumn("norm", F.sqrt(squares))


def _bucket_scores(queries: list[Query], best: list[np.ndarray], bucket: pa.RecordBatch, top: int, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, rows, scores) of the documents of a bucket that may be among the ``top``.

    ``best`` holds the highest scores seen for each query, lowest first, and is updated.
    """
    lists = bucket["terms"]
    edges = lists.offsets.to_numpy().astype(np.int64)
    terms, impacts = lists.flatten().to_numpy(), bucket["impacts"].flatten().to_numpy()
    edges = edges - edges[0]
    rows = np.repeat(np.arange(len(bucket)), np.diff(edges))
    longest = bucket["norm"].to_numpy().max() * _SLACK
    by_term = np.argsort(terms, kind="stable")
    lists_of = np.searchsorted(terms[by_term], np.arange(size + 1))
    greatest = np.zeros(size, np.int64)
    np.maximum.at(greatest, terms, impacts)
    weight_of = np.zeros(size, np.int64)
    for place, query in enumerate(queries):
        to_beat = best[place][0] if len(best[place]) == top else 1
        if query.norm * longest < to_beat:
            continue
        # what the words from each one on can add: their greatest impacts, or Cauchy-Schwarz
        weights = query.weights.astype(float)
        rest = np.cumsum((weights * greatest[query.terms])[::-1])[::-1]
        rest = np.minimum(rest, np.sqrt(np.cumsum((weights**2)[::-1])[::-1]) * longest) * _SLACK
        needed = int(np.count_nonzero(rest >= to_beat))  # words without which the score is out of reach
        holding = [rows[by_term[lists_of[t] : lists_of[t + 1]]] for t in query.terms[:needed].tolist()]
        if not holding:
            continue
        found = np.unique(np.concatenate(holding))
        if not len(found):
            continue
        weight_of[query.terms] = query.weights
        lengths = edges[found + 1] - edges[found]
        starts = np.cumsum(lengths) - lengths
        entries = np.arange(lengths.sum()) + np.repeat(edges[found] - starts, lengths)
        scores = np.add.reduceat(weight_of[terms[entries]] * impacts[entries], starts)
        weight_of[query.terms] = 0
        enough = scores >= to_beat
        if enough.any():
            best[place] = np.sort(np.append(best[place], scores[enough]))[-top:]
            yield place, found[enough], scores[enough]


def _search(vectors: DataFrame, queries: list[Query], to_beat: dict[int, int], top: int, size: int) -> DataFrame:
    """``number``, ``doc_id`` and ``score`` of all documents that can still be among the ``top``."""

    def search(batches):
        # a score to beat stands for ``top`` documents that reach it
        best = [np.full(top, to_beat[q.number]) if q.number in to_beat else np.zeros(0, np.int64) for q in queries]
        kept: list[list] = [[] for _ in queries]
        for batch in batches:
            if not len(batch):
                continue
            ids = batch["doc_id"].fill_null(_LAST).to_numpy()
            for place, rows, scores in _bucket_scores(queries, best, batch, top, size):
                found = np.stack([-scores, ids[rows]])
                found = np.concatenate([*kept[place], found], axis=1)
                kept[place] = [found[:, np.lexsort((found[1], found[0]))[:top]]]
        for query, found in zip(queries, kept, strict=True):
            if found:
                scores, ids = found[0]
                yield pa.record_batch([pa.array(np.full(len(ids), query.number)), pa.array(ids), pa.array(-scores)], ["number", "doc_id", "score"])

    return map_batches(vectors.select("doc_id", "terms", "impacts", "norm"), search, "number long, doc_id long, score long")


def _best(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_block(docs: DataFrame, texts: list[str], top: int) -> DataFrame | None:
    """The best documents for each text, by its ``number`` in the list."""
    vocabulary, places = _item_terms(texts)
    if not len(vocabulary):
        return None
    counted = stored(_count_terms(docs, vocabulary), "search-terms")
    documents, words = counted.agg(F.count("*"), F.sum("n")).first()
    if not documents:
        return None
    holding = np.zeros(len(vocabulary), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    queries = [Query(number, terms, weights[terms]) for number, terms in enumerate(places) if len(terms)]

    vectors = stored(_impacts(counted, documents, words).repartitionByRange(F.desc("norm"), "doc_id").sortWithinPartitions(F.desc("norm")), "search-vectors")
    edge = (vectors.approxQuantile("norm", [1 - FIRST_SHARE], 0.005) or [0.0])[0]
    first = stored(_best(_search(vectors.where(F.col("norm") >= edge), queries, {}, top, len(vocabulary)), top), "search-first")
    to_beat = {r.number: r.score for r in first.where(F.col("rank") == top).select("number", "score").collect()}
    # below this length, no vector can reach any item's score
    shortest = min(to_beat.get(q.number, 0) / q.norm if q.norm else math.inf for q in queries) / _SLACK
    others = vectors.where((F.col("norm") < edge) & (F.col("norm") >= shortest))
    return _best(first.drop("rank").unionByName(_search(others, queries, to_beat, top, len(vocabulary))), top)


def search(docs: DataFrame, items: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` documents for each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are not read. Words are runs of ASCII letters and
    digits and all other characters beyond ASCII; A-Z count as a-z. Only
    documents with a score above 0 are listed; equal scores go by ``doc_id``,
    null ids last. Texts that are null or hold no word find nothing and are
    not found. Item rows that are equal in id and text are one item; repeated
    document rows each take a rank. Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = stored(items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL").distinct(), "search-items")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    results = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = _search_block(docs, [r.text for r in rows], top) if rows else None
        if found is not None:
            ids = spark.createDataFrame([(number, r.item_id) for number, r in enumerate(rows)], "number long, item_id long")
            results.append(found.join(F.broadcast(ids), "number").select("item_id", "rank", F.nullif("doc_id", F.lit(_LAST)).alias("doc_id"), "score"))
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return functools.reduce(DataFrame.unionByName, results)


def corpus_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return search(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
