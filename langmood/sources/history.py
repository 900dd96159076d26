"""A table of all versions of each comment, merged batch by batch.

Comments are dealt into buckets by id. A merge reads and rewrites only the
buckets that hold an id of the batch, into new folders, and then publishes a
small table that names each bucket's current folder. Readers follow that
table, so they see the state before or after a merge, never part of one, and a
merge that failed can simply be run again. One writer at a time. Folders that
are no longer current are left to a retention job.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from langmood.sources.store import current_report_path, publish_report

#: Buckets of a new table. Choose more for larger tables: a task rewrites one.
BUCKETS = 64
FIELDS = ["source_table", "subreddit", "author", "created_utc", "score", "gilded", "body"]
_STATE = "_state"


def _current(spark: SparkSession, root: str) -> tuple[int, dict[int, str]]:
    """Number of buckets, and the current folder of each that holds rows."""
    path = current_report_path(spark, root, _STATE)
    rows = spark.read.parquet(path).collect() if path else []
    return (rows[0]["buckets"] if rows else 0), {r["bucket"]: r["folder"] for r in rows}


def _read(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    return spark.read.parquet(*[f"{root}/{folder}" for folder in folders])


def merge_versions(batch: DataFrame, root: str, buckets: int = BUCKETS) -> list[int]:
    """Merge raw comments in any order, repeated ones included; returns the buckets rewritten.

    Rows equal in ``comment_id`` and ``ingested_at`` are copies. ``buckets``
    counts for a new table only.
    """
    spark, root = batch.sparkSession, root.rstrip("/")
    known, folders = _current(spark, root)
    buckets = known or buckets
    bucket = F.pmod(F.xxhash64("comment_id"), F.lit(buckets)).cast("int")
    arrived = batch.select("comment_id", *FIELDS, F.col("ingested_at").alias("valid_from"), bucket.alias("bucket"))
    touched = sorted(r["bucket"] for r in arrived.select("bucket").distinct().collect())
    if not touched:
        return []
    old = [folders[b] for b in touched if b in folders]
    if old:
        arrived = arrived.unionByName(_read(spark, root, old).select("comment_id", *FIELDS, "valid_from").withColumn("bucket", bucket))
    rows = arrived.repartition(len(touched), "bucket").dropDuplicates(["bucket", "comment_id", "valid_from"])
    order = Window.partitionBy("bucket", "comment_id").orderBy("valid_from")
    versions = rows.select("*", F.row_number().over(order).alias("version"), F.lead("valid_from").over(order).alias("valid_to"))
    written = f"merge-{uuid.uuid4().hex}"
    versions.write.partitionBy("bucket").parquet(f"{root}/{written}")
    folders |= {b: f"{written}/bucket={b}" for b in touched}
    state = spark.createDataFrame([(buckets, b, folder) for b, folder in sorted(folders.items())], "buckets int, bucket int, folder string")
    publish_report(state.coalesce(1), root, _STATE)
    return touched


def read_versions(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """All versions of all comments, or those that were current at a moment."""
    _, folders = _current(spark, root.rstrip("/"))
    if not folders:
        raise FileNotFoundError(f"no comments have been merged under {root}")
    rows = _read(spark, root.rstrip("/"), list(folders.values()))
    if as_of is not None:
        moment = F.lit(as_of)
        rows = rows.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
    return rows.select("comment_id", "version", *FIELDS, "valid_from", "valid_to")
