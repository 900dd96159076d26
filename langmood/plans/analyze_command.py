"""The analyze command: read every stored table as one bag, compute the
reports and publish each under its name.

Mentions are computed once; the pair statistics (bounded by languages x
communities) are persisted while several reports are derived from them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from langmood.operators import mentions, reports, stats, trends
from langmood.session import run_dir
from langmood.sources.store import publish_report, read_report, scan_stored
from langmood.vocabulary import COHORT_CHARTS, Vocabulary


def deep_dive(store: DataFrame, focus: str = "scala") -> dict[str, DataFrame]:
    pairs = stats.language_subreddit_stats(mentions.explode_mentions(store))
    return {
        f"view_of_{focus}": reports.language_across_subreddits(pairs, focus),
        f"{focus}_view_of": reports.subreddit_view_of_languages(pairs, focus),
    }


def run_deep_dive(spark: SparkSession, store_root: str, report_root: str, focus: str = "scala") -> DataFrame:
    """Publish the two deep-dive reports; return their bar-chart rows."""
    store = scan_stored(spark, store_root)
    views = deep_dive(store, focus)
    for name, df in views.items():
        publish_report(df, report_root, name)
    across = read_report(spark, report_root, f"view_of_{focus}")
    view_of = read_report(spark, report_root, f"{focus}_view_of")
    return reports.deep_dive_bars(across, view_of, f"view_of_{focus}", f"{focus}_view_of")


def all_reports(store: DataFrame, vocab: Vocabulary, focus: str = "scala") -> dict[str, DataFrame]:
    """Every report of the analyze command, by published name."""
    m = mentions.explode_mentions(store)
    pairs = stats.language_subreddit_stats(m).persist(StorageLevel.MEMORY_AND_DISK)
    lang = stats.language_stats(m)
    cohort_monthly = trends.cohort_monthly_sentiment(m, vocab.cohorts)
    out = {
        "languages_by_sentiment": reports.languages_by_sentiment(lang),
        "top_languages": reports.top_languages(lang, 10),
        "most_hated_per_subreddit": stats.extreme_per_subreddit(pairs, highest=False),
        "most_loved_per_subreddit": stats.extreme_per_subreddit(pairs, highest=True),
        "cross_community_pairs": stats.cross_community_pairs(pairs),
        "trend_series": reports.trend_series(cohort_monthly, COHORT_CHARTS),
        f"view_of_{focus}": reports.language_across_subreddits(pairs, focus),
        f"{focus}_view_of": reports.subreddit_view_of_languages(pairs, focus),
    }
    return out


def run_all_reports(
    spark: SparkSession, store_root: str, report_root: str, vocab: Vocabulary, focus: str = "scala"
) -> DataFrame:
    """Publish every report; return an index ``(report, rows)`` read back."""
    store = scan_stored(spark, store_root)
    names = []
    for name, df in all_reports(store, vocab, focus).items():
        publish_report(df, report_root, name)
        names.append(name)
    index = None
    for name in names:
        counted = read_report(spark, report_root, name).groupBy().count()
        part = counted.selectExpr(f"'{name}' AS report", "count AS rows")
        index = part if index is None else index.unionByName(part)
    return index


def default_roots(spark: SparkSession) -> str:
    return run_dir(spark, "analyze")
