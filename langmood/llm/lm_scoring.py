"""Score documents by cross-entropy difference between two bigram models.

One model is of the target text (documents labelled good), the other of the
whole corpus. They share vocabulary, order and smoothing, and the background
counts are scaled to the target's size, so the losses differ by content
only. A document's score is the mean over its words of target loss minus
background loss: the lower, the more it reads like the target.

Every word and word pair of the corpus has a count of its own, found by a
64-bit key. The counts are a table in groups of keys, whose number follows
the corpus. To score, documents are gathered in chunks; each chunk asks the
groups for the counts of its distinct keys, so a common pair is asked for
once a chunk.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langmood.llm import words
from langmood.llm.expressions import map_batches, shuffles_dropped
from langmood.operators.names import may_be_listed
from langmood.session import run_dir

#: Weight, in occurrences, of the word model when a pair is looked up.
SMOOTHING = 5.0
_WORDS_AT_ONCE = 2_000_000
_WORDS_IN_CHUNK = 1_000_000
_WORDS_IN_GROUP = 2_000_000
_COUNTS = "keys binary, background binary, target binary"


def _keys(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of words (even) and of pairs (odd), and which words have one before them in their text."""
    pairs = np.append(np.zeros(min(1, len(hashes)), np.uint64), words.window_hashes(hashes, 2))
    follows = np.ones(len(hashes), dtype=bool)
    follows[first[:-1][np.diff(first) > 0]] = False
    return hashes & ~np.uint64(1), pairs | np.uint64(1), follows


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers byte by byte: the high bytes, mostly zero, compress away."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").reshape(-1)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as the steps between them."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data), dtype=np.uint64)


def _by_group(keys: np.ndarray, groups: int) -> Iterator[tuple[int, slice]]:
    """The groups that ascending keys fall into, and where."""
    group = (keys >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
    edges = np.searchsorted(group, np.arange(groups + 1, dtype=np.uint64))
    for k in np.flatnonzero(np.diff(edges)).tolist():
        yield k, slice(edges[k], edges[k + 1])


def _batch(rows: list[tuple], **types: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in types]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))


def _read(folder: str, columns: list[str] | None = None) -> list[dict]:
    """The rows of a folder, none if it is missing; ``columns`` picks some."""
    filesystem, path = pa.fs.FileSystem.from_uri(folder)
    if filesystem.get_file_info(path).type == pa.fs.FileType.NotFound:
        return []
    return pa.dataset.dataset(path, filesystem=filesystem, format="parquet").to_table(columns=columns).to_pylist()


@functools.lru_cache(maxsize=1)
def _totals(models: str) -> dict:
    return _read(f"{models}/totals")[0]


def _add_up(group: pa.Table) -> pa.Table:
    """A group's counts, less one occurrence, else a text would vouch for itself."""
    keys = np.concatenate([_unpacked_keys(x) for x in group["keys"].to_pylist()])
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys = keys[new]
    counts = [np.add.reduceat(np.concatenate([_unpacked(x) for x in group[c].to_pylist()])[order], new) for c in ("background", "target")]
    background, target = (np.maximum(c, 1) - np.uint64(1) for c in counts)
    word, some = keys & np.uint64(1) == 0, background > 0
    totals = (int(background[word].sum()), int(target[word].sum()), int(word.sum()))
    row = (group["group"][0].as_py(), _packed_keys(keys[some]), _packed(background[some]), _packed(target[some]), *totals)
    types = dict.fromkeys(("keys", "background", "target"), pa.binary()) | dict.fromkeys(("n_background", "n_target", "n_words"), pa.int64())
    return pa.Table.from_batches([_batch([row], group=pa.int64(), **types)])


def _text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def train_models(docs: DataFrame, text_bytes: int | None = None) -> str:
    """Count words and pairs of all ``text``; rows with ``target`` make the target.

    Returns the folder with the counts. ``text_bytes`` is about how much text
    there is; if not given, it is found by a pass over ``docs``.
    """
    groups = max(64, (_text_bytes(docs) if text_bytes is None else text_bytes) // 6 // _WORDS_IN_GROUP)

    def count(batches):
        everything, good, size = [], [], 0

        def flush():
            keys, background = np.unique(np.concatenate(everything), return_counts=True)
            some, counts = np.unique(np.concatenate(good), return_counts=True)
            target = np.zeros(len(keys), np.int64)
            target[np.searchsorted(keys, some)] = counts
            everything.clear()
            good.clear()
            rows = [(k, _packed_keys(keys[at]), _packed(background[at]), _packed(target[at])) for k, at in _by_group(keys, groups)]
            return _batch(rows, group=pa.int64(), keys=pa.binary(), background=pa.binary(), target=pa.binary())

        for batch in batches:
            targets = batch["target"].to_numpy(zero_copy_only=False).astype(bool)
            for row, end, data, offsets in words.text_slices(batch["text"]):
                found = words.find_words(data, offsets)
                one, pair, follows = _keys(found.hashes, found.first)
                is_good = np.repeat(targets[row:end], np.diff(found.first))
                everything.extend((one, pair[follows]))
                good.extend((one[is_good], pair[follows & is_good]))
                size += len(one)
                if size >= _WORDS_AT_ONCE:
                    yield flush()
                    size = 0
        if size:
            yield flush()

    path, spark = run_dir(docs.sparkSession, "language-models"), docs.sparkSession
    totals = "n_background long, n_target long, n_words long"
    counts = map_batches(docs.select("text", "target"), count, f"group long, {_COUNTS}")
    with shuffles_dropped(spark):
        counts.groupBy("group").applyInArrow(_add_up, f"group long, {_COUNTS}, {totals}").write.partitionBy("group").option("compression", "zstd").parquet(f"{path}/counts")
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_background", "n_target", "n_words")]
    spark.read.schema(totals).parquet(f"{path}/counts").agg(*sums).withColumn("groups", F.lit(groups)).write.parquet(f"{path}/totals")
    return path


def _chunks(docs: DataFrame) -> DataFrame:
    """Documents' word hashes, about a million in a row, stored: they are read twice.

    Rows are large, so each is a row group of its own: Spark holds a row group
    whole, and would else gather all rows of a task in one.
    """

    def gather(batches):
        number, ids, sizes, hashes = TaskContext.get().partitionId() << 32, [], [], []

        def flush():
            row = (number, pa.concat_arrays(ids).to_pylist(), np.concatenate(sizes), np.concatenate(hashes).tobytes())
            for waiting in (ids, sizes, hashes):
                waiting.clear()
            return _batch([row], chunk=pa.int64(), doc_ids=pa.list_(pa.int64()), sizes=pa.list_(pa.int64()), words=pa.binary())

        for batch in batches:
            for row, end, data, offsets in words.text_slices(batch["text"]):
                found = words.find_words(data, offsets)
                ids.append(batch["doc_id"][row:end])
                sizes.append(np.diff(found.first))
                hashes.append(found.hashes)
                if sum(map(len, hashes)) >= _WORDS_IN_CHUNK:
                    yield flush()
                    number += 1
        if ids:
            yield flush()

    path, schema = run_dir(docs.sparkSession, "scored-words"), "chunk long, doc_ids array<long>, sizes array<long>, words binary"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    map_batches(texts, gather, schema).write.option("compression", "zstd").option("parquet.block.row.count.limit", 1).parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def _chunk_keys(sizes: pa.Scalar, hashes: pa.Scalar) -> tuple[np.ndarray, ...]:
    """Each text's first word; the keys of all words; the distinct ones."""
    first = np.append(0, np.cumsum(sizes.values.to_numpy()))
    one, pair, follows = _keys(np.frombuffer(hashes.as_buffer(), np.uint64), first)
    keys = np.concatenate([one, pair[follows]])
    keys.sort()
    return first, one, pair, follows, keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]


def _losses(counts: np.ndarray, size: float, n_words: int, one: np.ndarray, pair: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Loss of every word; ``one`` and ``pair`` tell where its counts are."""
    found = counts[one]
    alone = (found + 0.5) / (size + 0.5 * (n_words + 1))
    after = (counts[pair] + SMOOTHING * alone) / (np.append(found[:1], found[:-1]) + SMOOTHING)
    return -np.log(np.where(follows, after, alone))


def score_documents(docs: DataFrame, models: str) -> DataFrame:
    """Each document's mean losses and ``score`` under the models in a folder.

    Texts without words, null included, have null losses and score.
    """

    def ask(batches):
        for batch in batches:
            for chunk, sizes, hashes in zip(*(batch[c] for c in ("chunk", "sizes", "words")), strict=True):
                keys = _chunk_keys(sizes, hashes)[-1]
                rows = [(k, chunk.as_py(), _packed_keys(keys[at])) for k, at in _by_group(keys, _totals(models)["groups"])] if len(keys) else []
                yield _batch(rows, group=pa.int64(), chunk=pa.int64(), keys=pa.binary())

    def answer(asked: pa.Table) -> pa.Table:
        group = asked["group"][0].as_py()
        known = _read(f"{models}/counts/group={group}")
        # a last key that nothing equals, so that every search ends on one
        keys = np.concatenate([*(_unpacked_keys(r["keys"]) for r in known), np.zeros(1, np.uint64)])
        counts = [np.concatenate([*(_unpacked(r[c]) for r in known), np.zeros(1, np.uint64)]) for c in ("background", "target")]
        rows = []
        for chunk, data in zip(asked["chunk"].to_pylist(), asked["keys"].to_pylist(), strict=True):
            wanted = _unpacked_keys(data)
            at = np.searchsorted(keys[:-1], wanted)
            rows.append((chunk, group, *(_packed(np.where(keys[at] == wanted, c[at], 0)) for c in counts)))
        return pa.Table.from_batches([_batch(rows, chunk=pa.int64(), group=pa.int64(), background=pa.binary(), target=pa.binary())])

    def score(batches):
        for batch in batches:
            for chunk, ids, sizes, hashes in zip(*(batch[c] for c in ("chunk", "doc_ids", "sizes", "words")), strict=True):
                first, one, pair, follows, keys = _chunk_keys(sizes, hashes)
                sums = np.zeros((2, len(first) - 1))
                if len(keys):
                    total = _totals(models)
                    pair[~follows] = one[~follows]  # not looked at, but must be found
                    places = [np.searchsorted(keys, some).astype(np.int32) for some in (one, pair)]
                    del keys, one, pair
                    # one model after the other, so that only one's counts are in memory
                    for row, (model, scale) in enumerate({"background": total["n_target"] / max(total["n_background"], 1), "target": 1.0}.items()):
                        answers = sorted(_read(f"{answered}/chunk={chunk.as_py()}", ["group", model]), key=lambda r: r["group"])
                        counts = np.concatenate([_unpacked(r[model]) for r in answers]) * scale
                        del answers
                        losses = np.append(0.0, np.cumsum(_losses(counts, total["n_target"], total["n_words"], *places, follows)))
                        sums[row] = np.diff(losses[first])
                        del counts, losses
                counts = np.diff(first)
                background, target = sums / np.maximum(counts, 1)
                values = [pa.array(v, mask=counts == 0) for v in (target, background, target - background)]
                yield pa.record_batch([ids.values, pa.array(counts), *values], ["doc_id", "n_words", "target_loss", "background_loss", "score"])

    chunks, answered = _chunks(docs), run_dir(docs.sparkSession, "word-counts")
    asked = map_batches(chunks.select("chunk", "sizes", "words"), ask, "group long, chunk long, keys binary")
    answers = asked.groupBy("group").applyInArrow(answer, "chunk long, group long, background binary, target binary")
    with shuffles_dropped(docs.sparkSession):
        answers.repartition("chunk").write.partitionBy("chunk").option("compression", "zstd").parquet(answered)
    return map_batches(chunks, score, "doc_id long, n_words long, target_loss double, background_loss double, score double")


def mark_target(docs: DataFrame, good: DataFrame) -> DataFrame:
    """``text`` and ``target``: whether the document's ``doc_id`` is in ``good``.

    Only texts whose id passes a small filter of the good ids are shuffled.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    good = good.select(F.col("doc_id").cast("long").alias("name")).where("name IS NOT NULL").distinct()
    may_be_good = F.coalesce(may_be_listed(F.col("doc_id"), good, good.count()), F.lit(False))
    found = docs.where(may_be_good).join(good.withColumn("target", F.lit(True)), F.col("doc_id") == F.col("name"), "left")
    return found.select("text", F.coalesce("target", F.lit(False)).alias("target")).unionByName(docs.where(~may_be_good).select("text", F.lit(False).alias("target")))


def corpus_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; those labelled good and not toxic are the target."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    labelled = mark_target(docs, labels.where("quality = 1 and toxic = 0"))
    return score_documents(docs, train_models(labelled, _text_bytes(docs)))
