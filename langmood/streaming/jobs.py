"""Structured Streaming jobs over arriving raw comments and appended stored
comments.

Every job keeps its progress in a checkpoint folder, so stopping and
restarting it with the same folders neither loses nor repeats input.
``run_to_completion`` drives a job over whatever input is available now.

- ``start_first_arrivals``: one row per comment id, its earliest arrival.
  Each micro-batch is reduced to one row per id and compared with the ids
  already written.
- ``late_comments``: rows that arrived more than an allowance after creation.
- ``daily_mentions`` / ``hourly_subreddit_sentiment``: event-time windows
  (1 day / 1 hour) on the creation time, over first arrivals that are not
  late and pass the import rules. Windows are emitted in update mode and
  merged into a versioned result table.
- ``running_language_stats``: per-language running aggregate over appended
  stored rows.
- ``continuous_import``: the import as a stream, appending stored rows to
  per-table directories with per-batch idempotent writes.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from langmood.functions.lists import encode_list
from langmood.functions.numbers import parse_long
from langmood.functions.sentiment import legacy_comment_sentiment
from langmood.functions.time import utc_day
from langmood.operators import ingest, mentions, stats
from langmood.plans.importer import table_name_col, to_stored
from langmood.schemas import RAW_COMMENT_SCHEMA
from langmood.streaming.sinks import BatchTableDirs, FirstArrivals, VersionedResult
from langmood.vocabulary import Vocabulary

THREE_DAYS = 3 * 24 * 3600
#: Epoch seconds of the first and last second of the years 1 to 9999.
CALENDAR_SECONDS = (-62_135_596_800, 253_402_300_799)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, then stop it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# -- first arrivals ------------------------------------------------------------


def start_first_arrivals(raw_stream: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """The earliest arrival of each comment id; later copies are never written.

    Every micro-batch adds one folder below ``out_path`` (exactly once).
    """
    sink = FirstArrivals(out_path)
    return (
        raw_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: sink.write(df, batch_id))
        .trigger(availableNow=True)
        .start()
    )


# -- late rows -------------------------------------------------------------------


def _within_allowance(allowance_seconds: int) -> Column:
    """Whether a row arrived at most that long after creation.

    Compared on the creation side: any 64-bit creation time is safe there.
    """
    arrival = F.ceil(F.unix_micros("ingested_at") / 1_000_000)
    return parse_long("created_utc") >= arrival - allowance_seconds


def late_comments(raw_stream: DataFrame, allowance_seconds: int = THREE_DAYS) -> DataFrame:
    """Distinct (comment_id, ingested_at) arriving more than the allowance
    after creation. State is kept for late rows only, and for good, so the
    result doesn't depend on the order of arrival. ``lateness_seconds`` is
    null where it exceeds 64 bits."""
    arrival = F.floor(F.unix_micros("ingested_at") / 1_000_000)
    return (
        raw_stream.where(~_within_allowance(allowance_seconds))
        .dropDuplicates(["comment_id", "ingested_at"])
        .select("comment_id", "ingested_at", parse_long("created_utc").alias("created_utc"))
        .withColumn("lateness_seconds", F.try_subtract(arrival, F.col("created_utc")))
    )


def start_late_comments(raw_stream: DataFrame, out_path: str, checkpoint: str, allowance_seconds: int = THREE_DAYS) -> StreamingQuery:
    return (
        late_comments(raw_stream, allowance_seconds)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


# -- windowed counts over counted comments ----------------------------------------
#
# The allowance for late rows is checked row by row. There is no watermark: it
# would follow the newest creation time, and one future-dated comment would
# make it drop all others. State is one row for each result row.


def counted_comments(first: DataFrame, vocab: Vocabulary, allowance_seconds: int = THREE_DAYS) -> DataFrame:
    """First arrivals that are not late and pass the import rules, annotated,
    with their creation time as an event-time column. Rows created outside
    the years 1 to 9999 have no calendar day and are left out."""
    created = parse_long("created_utc")
    on_time = first.where(_within_allowance(allowance_seconds) & created.between(*CALENDAR_SECONDS))
    return ingest.annotate_comments(on_time, vocab).withColumn(
        "created_ts", F.timestamp_seconds("created_utc")
    )


def daily_mentions(counted: DataFrame) -> DataFrame:
    """Keyword mentions per (language, UTC creation day)."""
    return (
        counted.select("created_ts", "created_utc", F.explode("keywords").alias("language"))
        .groupBy(F.window("created_ts", "1 day").alias("w"), "language")
        .agg(F.count(F.lit(1)).alias("mentions"))
        .select(
            "language",
            utc_day(F.unix_seconds(F.col("w.start"))).alias("day"),
            "mentions",
        )
    )


def hourly_subreddit_sentiment(counted: DataFrame) -> DataFrame:
    """Comments and mean legacy comment sentiment per (community, UTC hour)."""
    legacy = legacy_comment_sentiment(F.col("sentence_classes"), encode_list("sentence_classes"))
    return (
        counted.select("created_ts", "subreddit", legacy.alias("s"))
        .groupBy("subreddit", F.window("created_ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("comments"), F.avg("s").alias("avg_sentiment"))
        .select("subreddit", F.col("w.start").alias("window_start"), "comments", "avg_sentiment")
    )


def start_merged(updates: DataFrame, result: VersionedResult, checkpoint: str) -> StreamingQuery:
    """Run an aggregate in update mode, merging each batch into ``result``."""
    return (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: result.merge(df, batch_id))
        .trigger(availableNow=True)
        .start()
    )


def running_language_stats(stored_stream: DataFrame) -> DataFrame:
    """Per-language running means and mention count over appended stored rows."""
    return stats.language_stats(mentions.explode_mentions(stored_stream), with_count=True)


# -- continuous import -------------------------------------------------------------


def start_continuous_import(raw_stream: DataFrame, vocab: Vocabulary, store_root: str, checkpoint: str) -> StreamingQuery:
    """Annotate arriving raw comments and append them to the store."""
    annotated = ingest.annotate_comments(raw_stream, vocab)
    stored = to_stored(annotated, table_name_col(F.col("source_table")))
    sink = BatchTableDirs(store_root)
    return (
        stored.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: sink.write(df, batch_id))
        .trigger(availableNow=True)
        .start()
    )


def stream_path(spark: SparkSession, path: str) -> str:
    """A file stream reads folders or globs; a single file becomes a glob
    that matches only itself."""
    from langmood.sources.files import FileSystem

    fs = FileSystem(spark, path)
    p = path.rstrip("/")
    if fs.exists(p) and fs._fs.getFileStatus(fs._path(p)).isFile():
        return f"{p[:-1]}[{p[-1]}]"
    return p


def read_stream_parquet(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or one file) as a stream with a declared schema."""
    path = stream_path(spark, path)
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
