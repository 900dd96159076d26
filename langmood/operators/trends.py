"""Monthly trends over mentions: sentiment per month, cohorts, volume,
moving averages, month-over-month change and monthly rankings.

Months are calendar months of the creation time in an explicit zone
(default UTC), never the session's or the machine's zone. Each trend first
aggregates mentions to (language, month), a table bounded by the vocabulary
times the number of months; windows then run over that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from langmood.functions.time import month_bucket


def with_month(mentions: DataFrame, zone: str = "UTC") -> DataFrame:
    return mentions.withColumn("time", month_bucket("created_utc", zone))


def monthly_sentiment(mentions: DataFrame, languages=None, zone: str = "UTC") -> DataFrame:
    """Mean mention sentiment per language and month; empty months absent."""
    if languages is not None:
        mentions = mentions.where(F.col("language").isin(sorted(set(languages))))
    return (
        with_month(mentions, zone)
        .groupBy("language", "time")
        .agg(F.avg("sentiment").alias("sentiment"))
    )


def cohort_monthly_sentiment(
    mentions: DataFrame, cohorts: dict[str, tuple[str, ...]], zone: str = "UTC"
) -> DataFrame:
    """``monthly_sentiment`` for every cohort language, labelled by cohort.

    Months are aggregated once over the union of the cohorts' languages;
    the cohort label is attached afterwards from a literal map, so a
    language in two cohorts is aggregated once and labelled twice.
    """
    membership: dict[str, list[str]] = {}
    for cohort, langs in cohorts.items():
        for lang in langs:
            membership.setdefault(lang, []).append(cohort)
    if not membership:
        return mentions.sparkSession.createDataFrame(
            [], "cohort string, language string, time string, sentiment double"
        )
    label = F.create_map(
        *[
            x
            for lang, cs in sorted(membership.items())
            for x in (F.lit(lang), F.array(*[F.lit(c) for c in sorted(cs)]))
        ]
    )
    monthly = monthly_sentiment(mentions, membership.keys(), zone)
    return monthly.select(
        F.explode(F.element_at(label, F.col("language"))).alias("cohort"), "language", "time", "sentiment"
    )


def monthly_mention_volume(mentions: DataFrame, zone: str = "UTC") -> DataFrame:
    counts = with_month(mentions, zone).groupBy("language", "time").agg(F.count(F.lit(1)).alias("mentions"))
    return counts.withColumn(
        "share", F.col("mentions") / F.sum("mentions").over(Window.partitionBy("time"))
    )


def _month_index(time_col):
    # 'yyyy-MM' -> months since year 0, for calendar-aware ranges
    return F.substring(time_col, 1, 4).cast("int") * 12 + F.substring(time_col, 6, 2).cast("int") - 1


def monthly_sentiment_moving_average(mentions: DataFrame, months: int = 3, zone: str = "UTC") -> DataFrame:
    """Mean sentiment over the month and the ``months - 1`` calendar months
    before it, for every month the language has mentions."""
    per_month = (
        with_month(mentions, zone)
        .groupBy("language", "time")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("sentiment").cast("double").alias("s"))
        .withColumn("_m", _month_index(F.col("time")))
    )
    w = Window.partitionBy("language").orderBy("_m").rangeBetween(-(months - 1), 0)
    return per_month.select(
        "language",
        "time",
        F.sum("n").over(w).cast("bigint").alias("mentions_3m"),
        (F.sum("s").over(w) / F.sum("n").over(w)).alias("sentiment_3m"),
    )


def monthly_sentiment_change(monthly: DataFrame) -> DataFrame:
    """Change from the language's previous month with mentions."""
    w = Window.partitionBy("language").orderBy("time")
    return (
        monthly.withColumn("prev_time", F.lag("time").over(w))
        .withColumn("change", F.col("sentiment") - F.lag("sentiment").over(w))
        .select("language", "time", "sentiment", "prev_time", "change")
    )


def monthly_language_rank(mentions: DataFrame, k: int = 10, zone: str = "UTC") -> DataFrame:
    """Per month, the ``k`` most mentioned languages, ties by name."""
    counts = with_month(mentions, zone).groupBy("time", "language").agg(F.count(F.lit(1)).alias("mentions"))
    w = Window.partitionBy("time").orderBy(F.desc("mentions"), F.asc("language"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("time", "rank", "language", "mentions")
    )
