"""Streaming jobs run over the input tables as arriving data.

Each job reads its source folder or file as a stream, runs until the input
available now is processed (``availableNow``) and returns its result read
back from the sink. Checkpoints and sinks live below the shared work
folder; calling a ``start_*`` job again with the same folders resumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from langmood.schemas import RAW_COMMENT_SCHEMA, STORED_WITH_TABLE_SCHEMA
from langmood.session import run_dir
from langmood.sources.store import scan_stored
from langmood.streaming import jobs, surges
from langmood.streaming.sinks import VersionedResult
from langmood.vocabulary import Vocabulary


def first_arrivals_into(spark: SparkSession, raw_path: str, work: str) -> str:
    """Run the first-arrival stream from ``raw_path``; returns its sink path."""
    out = f"{work}/first_arrivals"
    q = jobs.start_first_arrivals(
        jobs.read_stream_parquet(spark, raw_path, RAW_COMMENT_SCHEMA), out, f"{work}/checkpoints/first_arrivals"
    )
    jobs.run_to_completion(q)
    return out


def windowed_into(spark: SparkSession, first_path: str, vocab: Vocabulary, work: str, kind: str) -> VersionedResult:
    counted = jobs.counted_comments(jobs.read_stream_parquet(spark, f"{first_path}/*", RAW_COMMENT_SCHEMA), vocab)
    if kind == "daily":
        updates, keys = jobs.daily_mentions(counted), ["language", "day"]
    else:
        updates, keys = jobs.hourly_subreddit_sentiment(counted), ["subreddit", "window_start"]
    result = VersionedResult(f"{work}/{kind}_result", keys)
    jobs.run_to_completion(jobs.start_merged(updates, result, f"{work}/checkpoints/{kind}"))
    return result


def _tables(spark: SparkSession, tables_dir: str):
    from langmood.plans.tables import Tables

    return Tables(spark, tables_dir)


def streaming_first_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    out = first_arrivals_into(spark, t.path("comment_dump"), run_dir(spark, "stream_first"))
    return spark.read.schema(RAW_COMMENT_SCHEMA).parquet(f"{out}/*")


def streaming_late_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    work = run_dir(spark, "stream_late")
    q = jobs.start_late_comments(
        jobs.read_stream_parquet(spark, t.path("comment_dump"), RAW_COMMENT_SCHEMA),
        f"{work}/late",
        f"{work}/checkpoints/late",
    )
    jobs.run_to_completion(q)
    return spark.read.parquet(f"{work}/late")


def streaming_daily_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    work = run_dir(spark, "stream_daily")
    first = first_arrivals_into(spark, t.path("comment_dump"), work)
    return windowed_into(spark, first, t.vocabulary, work, "daily").read(spark)


def streaming_subreddit_hourly_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    work = run_dir(spark, "stream_hourly")
    first = first_arrivals_into(spark, t.path("comment_dump"), work)
    return windowed_into(spark, first, t.vocabulary, work, "hourly").read(spark)


def streaming_language_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    work = run_dir(spark, "stream_stats")
    stream = jobs.read_stream_parquet(spark, t.path("comment_store"), STORED_WITH_TABLE_SCHEMA)
    result = VersionedResult(f"{work}/result", ["language"])
    jobs.run_to_completion(
        jobs.start_merged(jobs.running_language_stats(stream), result, f"{work}/checkpoints/stats")
    )
    return result.read(spark).select("language", "avg_score", "avg_gilded", "avg_sentiment", "mentions")


def streaming_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    work = run_dir(spark, "stream_import")
    root = f"{work}/store"
    q = jobs.start_continuous_import(
        jobs.read_stream_parquet(spark, t.path("comment_dump"), RAW_COMMENT_SCHEMA),
        t.vocabulary,
        root,
        f"{work}/checkpoints/import",
    )
    jobs.run_to_completion(q)
    return scan_stored(spark, root)


def streaming_mention_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a language is talked about far more than in the four weeks before."""
    t = _tables(spark, tables_dir)
    work = run_dir(spark, "stream_surges")
    surges.raise_alerts(spark, t.path("comment_dump"), t.vocabulary, work)
    return surges.read_alerts(spark, work)
