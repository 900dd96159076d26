"""Alerts for days on which a language is suddenly talked about far more than before.

Four steps share one work folder, each with its own checkpoint: the latest
arrival time, first arrivals, comments per language and creation day, and
the alerts. The arrival time is read first, so everything that had arrived
by then is counted before a day is judged. A day is judged once, when
comments created on it would by now arrive too late to count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from langmood.functions.time import SECONDS_PER_DAY, utc_day
from langmood.schemas import RAW_COMMENT_SCHEMA
from langmood.sources.files import FileSystem
from langmood.streaming import jobs
from langmood.streaming.sinks import VersionedResult
from langmood.vocabulary import Vocabulary

MIN_COMMENTS = 5
HISTORY_DAYS = 28
DEVIATIONS = 3
_UNTIL = "until-"
_ALERTS = "language string, day date, comments long, expected double"


def daily_comments(counted: DataFrame) -> DataFrame:
    """Comments that name each language, per UTC creation day."""
    named = counted.select(utc_day("created_utc").alias("day"), F.explode(F.array_distinct("keywords")).alias("language"))
    return named.groupBy("language", "day").agg(F.count(F.lit(1)).alias("comments"))


def mention_surges(daily: DataFrame, min_comments: int = MIN_COMMENTS, history_days: int = HISTORY_DAYS, deviations: int = DEVIATIONS) -> DataFrame:
    """Days with far more comments than the mean of the ``history_days`` before.

    Days without comments count as zero there. A language is judged from
    ``history_days`` after its first comment on. ``daily`` has one row for each
    language and day, so no window is longer than the calendar.
    """
    ordered = Window.partitionBy("language").orderBy(F.unix_date("day"))
    before = F.coalesce(F.sum("comments").over(ordered.rangeBetween(-history_days, -1)), F.lit(0))
    first = F.min(F.unix_date("day")).over(Window.partitionBy("language"))
    known = daily.select("language", "day", "comments", before.alias("before"), first.alias("first"))
    # comments > expected + deviations * sqrt(expected), in whole numbers
    above = F.col("comments") * history_days - F.col("before")
    surge = (above > 0) & (above * above > deviations * deviations * history_days * F.col("before"))
    old_enough = F.unix_date("day") - F.col("first") >= history_days
    return known.where(surge & old_enough & (F.col("comments") >= min_comments)).select("language", "day", "comments", (F.col("before") / history_days).alias("expected"))


def read_alerts(spark: SparkSession, work: str) -> DataFrame:
    """All alerts raised so far."""
    folders = _raised(spark, work)
    return spark.read.schema(_ALERTS).parquet(*folders.values()) if folders else spark.createDataFrame([], _ALERTS)


def _raised(spark: SparkSession, work: str) -> dict[dt.date, str]:
    """The folders of complete alerts by the last day that was judged."""
    fs, root = FileSystem(spark, work), f"{work}/alerts"
    names = [n for n in fs.list_dirs(root) if n.startswith(_UNTIL) and fs.is_complete(f"{root}/{n}")]
    return {dt.date.fromisoformat(n.removeprefix(_UNTIL)): f"{root}/{n}" for n in names}


def raise_alerts(spark: SparkSession, raw_path: str, vocab: Vocabulary, work: str, allowance_seconds: int = jobs.THREE_DAYS, **limits: int) -> None:
    """Take in what has arrived at ``raw_path`` and judge the days that are over.

    Call it again with the same ``work`` folder as more arrives, also after a
    stop at any point: alerts of a run are one folder, which counts once it is
    complete, and the next run goes on behind the last day judged. ``limits``
    are those of ``mention_surges``.
    """
    stream = lambda path: jobs.read_stream_parquet(spark, path, RAW_COMMENT_SCHEMA)
    clock = VersionedResult(f"{work}/clock", ["clock"])
    latest = stream(raw_path).groupBy(F.lit("arrival").alias("clock")).agg(F.max("ingested_at").alias("latest"))
    jobs.run_to_completion(jobs.start_merged(latest, clock, f"{work}/checkpoints/clock"))
    jobs.run_to_completion(jobs.start_first_arrivals(stream(raw_path), f"{work}/first_arrivals", f"{work}/checkpoints/first_arrivals"))
    daily = VersionedResult(f"{work}/daily_comments", ["language", "day"])
    counted = jobs.counted_comments(stream(f"{work}/first_arrivals/*"), vocab, allowance_seconds)
    jobs.run_to_completion(jobs.start_merged(daily_comments(counted), daily, f"{work}/checkpoints/daily_comments"))

    over = F.floor((F.unix_seconds("latest") - allowance_seconds) / SECONDS_PER_DAY) - 1
    arrived = clock.read(spark).select(F.date_from_unix_date(over.cast("int")).alias("day")).first()
    judged = max(_raised(spark, work), default=None)
    if arrived is None or arrived["day"] is None or judged is not None and arrived["day"] <= judged:
        return
    surges = mention_surges(daily.read(spark), **limits).where(F.col("day") <= F.lit(arrived["day"]))
    if judged is not None:
        surges = surges.where(F.col("day") > F.lit(judged))
    surges.write.mode("overwrite").parquet(f"{work}/alerts/{_UNTIL}{arrived['day']}")
