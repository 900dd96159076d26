"""Ranked report tables: language rankings, the deep-dive views of one
language or community, bar-chart rows and line-chart series.

The inputs here are already aggregated and bounded by the vocabulary
(at most languages x communities rows), so the global orderings below sort
a few hundred rows; the heavy lifting happened in the aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from langmood.vocabulary import COHORT_CHARTS


def languages_by_sentiment(language_stats: DataFrame) -> DataFrame:
    """All languages by mean sentiment, best first, ties by name."""
    w = Window.orderBy(F.desc("avg_sentiment"), F.asc("language"))
    return (
        language_stats.select("language", "avg_sentiment")
        .withColumn("position", F.row_number().over(w))
        .select("position", "language", "avg_sentiment")
        .orderBy("position")
    )


def top_languages(language_stats: DataFrame, k: int = 10) -> DataFrame:
    return languages_by_sentiment(language_stats).where(F.col("position") <= k).orderBy("position")


def _ascending_view(df: DataFrame, label: str) -> DataFrame:
    w = Window.orderBy(F.asc("sentiment"), F.asc(label))
    return (
        df.withColumn("position", F.row_number().over(w))
        .select("position", label, "sentiment")
        .orderBy("position")
    )


def language_across_subreddits(pairs: DataFrame, language: str = "scala") -> DataFrame:
    """How each community rates one language, harshest first."""
    rows = pairs.where(F.col("language") == language).select(
        "subreddit", F.col("avg_sentiment").alias("sentiment")
    )
    return _ascending_view(rows, "subreddit")


def subreddit_view_of_languages(pairs: DataFrame, subreddit: str = "scala") -> DataFrame:
    """How one community rates each language, harshest first."""
    rows = pairs.where(F.col("subreddit") == subreddit).select(
        "language", F.col("avg_sentiment").alias("sentiment")
    )
    return _ascending_view(rows, "language")


def deep_dive_bars(
    across: DataFrame,
    view_of: DataFrame,
    across_chart: str = "view_of_scala",
    view_chart: str = "scala_view_of",
) -> DataFrame:
    """Bar-chart rows of both deep-dive reports in one labelled table."""
    a = across.select(
        F.lit(across_chart).alias("chart"), "position", F.col("subreddit").alias("label"), "sentiment"
    )
    b = view_of.select(
        F.lit(view_chart).alias("chart"), "position", F.col("language").alias("label"), "sentiment"
    )
    return a.unionByName(b)


def trend_series(cohort_monthly: DataFrame, charts: dict[str, str] | None = None) -> DataFrame:
    """One time-ordered series per language for each cohort chart."""
    charts = charts or COHORT_CHARTS
    chart = F.create_map(*[x for k, v in sorted(charts.items()) for x in (F.lit(k), F.lit(v))])
    w = Window.partitionBy("chart", "series").orderBy("time")
    return (
        cohort_monthly.select(
            F.element_at(chart, F.col("cohort")).alias("chart"),
            F.col("language").alias("series"),
            "time",
            "sentiment",
        )
        .where(F.col("chart").isNotNull())
        .withColumn("position", F.row_number().over(w))
        .select("chart", "series", "position", "time", "sentiment")
    )
