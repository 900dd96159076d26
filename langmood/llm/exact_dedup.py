"""Find documents with equal texts and the one of each group that stays.

Texts are equal when they are the same after every run of ASCII white space
is replaced by one space. Documents are grouped by a 128-bit hash of that
text. Only where a hash may repeat are the texts themselves moved, and they
are compared byte by byte: texts are a grouping key, so each task first
reduces its own copies, and a group that holds a third of all documents sends
one text a task. What goes back to the documents is as small as a hash.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from langmood.llm.expressions import SPACES, map_batches, stored
from langmood.llm.repeats import repeat_filter

#: Groups that hold more than one in so many documents are joined without a shuffle.
HOT_SHARE = 10_000


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    return batch["key"].to_numpy().view(np.uint64)


def _equal_texts(texts: DataFrame, hashes: DataFrame, documents: int) -> DataFrame:
    """Groups of two and more equal texts: hashes, smallest id and size."""
    load = repeat_filter(hashes.select(F.xxhash64("hash").alias("key")), lambda batch: iter([_keys(batch)]), documents)

    def repeated(batches):
        may_repeat = load()
        for batch in batches:
            yield batch.filter(pa.array(may_repeat(_keys(batch))))

    moved = map_batches(texts.withColumn("key", F.xxhash64("hash")), repeated, "doc_id long, text string, hash string, text_sha256 string, key long")
    same = moved.groupBy("hash", "text_sha256", "text").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return same.where("group_size > 1").drop("text")


def mark_copies(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row.

    The row with the smallest ``doc_id`` of a group stays. Null text counts as
    empty. Null ids come after all others; a group without any id has a null
    ``keep_id``. Rows that share id and text are one document: all count in
    ``group_size`` and are kept or dropped together. Other columns are not read.
    """
    text = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), SPACES, " ")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    texts = texts.select("doc_id", "text", content_hash(F.col("text")).cast("string").alias("hash"), F.sha2("text", 256).alias("text_sha256"))
    hashes = stored(texts.drop("text"), "exact-copies")
    documents = hashes.count()
    # Texts with equal hashes were compared, so both hashes together name one text.
    groups = stored(_equal_texts(texts, hashes, documents), "equal-texts")
    same_text = ["hash", "text_sha256"]
    hot = F.broadcast(groups.where(F.col("group_size") * HOT_SHARE > documents))  # fewer than HOT_SHARE rows
    others = groups.where(F.col("group_size") * HOT_SHARE <= documents)
    marked = hashes.join(hot, same_text).unionByName(hashes.join(hot, same_text, "left_anti").join(others, same_text, "left"), allowMissingColumns=False)
    size = F.coalesce("group_size", F.lit(1)).cast("long")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return marked.select("doc_id", keep.alias("keep_id"), size.alias("group_size"), F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without those whose text a smaller ``doc_id`` has; all columns stay.

    Rows without an id can't be told apart and stay.
    """
    return docs.join(mark_copies(docs).where("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def corpus_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one with its text stays."""
    return mark_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
