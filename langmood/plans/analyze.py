"""Analysis jobs over the comment store.

Each function takes a session and the folder holding the input tables and
returns the report as a DataFrame. All of them start from the store, decode
its lists, turn comments into mentions and aggregate; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langmood.functions.time import month_bucket
from langmood.operators import adjustment, authors, confidence, graph, mentions, phases, quality, reports, stats, trends
from langmood.plans.raw_text import write_quarantine
from langmood.plans.tables import Tables
from langmood.session import run_dir
from langmood.sources import partials

STORE_LISTS = ["subreddit", "createdTimestamp", "keywordList", "sentiment", "keywords", "sentence_classes"]


def _mentions(spark: SparkSession, tables_dir: str, mode: str = mentions.LEGACY) -> DataFrame:
    return mentions.explode_mentions(Tables(spark, tables_dir).store(), mode)


def _pairs(spark: SparkSession, tables_dir: str, mode: str = mentions.LEGACY) -> DataFrame:
    return stats.language_subreddit_stats(_mentions(spark, tables_dir, mode))


def explode_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mentions(spark, tables_dir)


def comment_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mentions.comment_sentiment(Tables(spark, tables_dir).store()).select(
        "subreddit", "author", "createdTimestamp", "sentiment", "legacy_sentiment", "mean_sentiment"
    )


def decode_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mentions.decode_lists(Tables(spark, tables_dir).store()).select(*STORE_LISTS)


def month_bucket_of_store(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    return (
        Tables(spark, tables_dir)
        .store()
        .select("createdTimestamp")
        .distinct()
        .select("createdTimestamp", month_bucket("createdTimestamp", zone).alias("month"))
    )


def language_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.language_stats(_mentions(spark, tables_dir))


def language_stats_true_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.language_stats(_mentions(spark, tables_dir, mentions.MEAN), with_count=True)


def language_subreddit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pairs(spark, tables_dir)


def language_subreddit_stats_true_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pairs(spark, tables_dir, mentions.MEAN)


def filter_min_support(spark: SparkSession, tables_dir: str, threshold: int = 40) -> DataFrame:
    return stats.filter_min_support(_pairs(spark, tables_dir), threshold)


def most_hated_per_subreddit(spark: SparkSession, tables_dir: str, threshold: int = 40) -> DataFrame:
    return stats.extreme_per_subreddit(_pairs(spark, tables_dir), highest=False, threshold=threshold)


def most_loved_per_subreddit(spark: SparkSession, tables_dir: str, threshold: int = 40) -> DataFrame:
    return stats.extreme_per_subreddit(_pairs(spark, tables_dir), highest=True, threshold=threshold)


def cross_community_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.cross_community_pairs(_pairs(spark, tables_dir))


def filter_language_cohort(spark: SparkSession, tables_dir: str, cohort: str = "new") -> DataFrame:
    vocab = Tables(spark, tables_dir).vocabulary
    return mentions.filter_languages(_mentions(spark, tables_dir), vocab.cohort_terms(cohort))


def languages_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.languages_by_sentiment(stats.language_stats(_mentions(spark, tables_dir)))


def top_languages(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.top_languages(stats.language_stats(_mentions(spark, tables_dir)), k)


def language_across_subreddits(spark: SparkSession, tables_dir: str, language: str = "scala") -> DataFrame:
    return reports.language_across_subreddits(_pairs(spark, tables_dir), language)


def subreddit_view_of_languages(spark: SparkSession, tables_dir: str, subreddit: str = "scala") -> DataFrame:
    return reports.subreddit_view_of_languages(_pairs(spark, tables_dir), subreddit)


def deep_dive_bars(spark: SparkSession, tables_dir: str, focus: str = "scala") -> DataFrame:
    pairs = _pairs(spark, tables_dir)
    return reports.deep_dive_bars(
        reports.language_across_subreddits(pairs, focus),
        reports.subreddit_view_of_languages(pairs, focus),
        across_chart=f"view_of_{focus}",
        view_chart=f"{focus}_view_of",
    )


def monthly_sentiment(spark: SparkSession, tables_dir: str, cohort: str = "std") -> DataFrame:
    vocab = Tables(spark, tables_dir).vocabulary
    return trends.monthly_sentiment(_mentions(spark, tables_dir), vocab.cohort_terms(cohort))


def cohort_monthly_sentiment(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    vocab = Tables(spark, tables_dir).vocabulary
    return trends.cohort_monthly_sentiment(_mentions(spark, tables_dir), vocab.cohorts, zone)


def monthly_sentiment_local_zone(
    spark: SparkSession, tables_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    return cohort_monthly_sentiment(spark, tables_dir, zone)


def trend_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trend_series(cohort_monthly_sentiment(spark, tables_dir))


def pair_stats_with_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.pair_stats_with_totals(_mentions(spark, tables_dir))


def language_sentiment_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.language_sentiment_spread(_mentions(spark, tables_dir))


def gilded_share_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.gilded_share_per_language(_mentions(spark, tables_dir))


def score_weighted_language_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.score_weighted_language_sentiment(_mentions(spark, tables_dir))


def language_mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.language_mention_counts(Tables(spark, tables_dir).store())


def subreddit_language_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.subreddit_language_share(_mentions(spark, tables_dir))


def subreddit_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.subreddit_sentiment_summary(Tables(spark, tables_dir).store())


def sentence_class_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.sentence_class_histogram(Tables(spark, tables_dir).store())


def co_mentioned_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.co_mentioned_languages(Tables(spark, tables_dir).store())


def comention_components(spark: SparkSession, tables_dir: str, threshold: int = 40) -> DataFrame:
    store = Tables(spark, tables_dir).store()
    return graph.comention_components(
        mentions.explode_mentions(store), stats.co_mentioned_languages(store), threshold
    )


def distinct_authors_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return authors.distinct_authors_per_language(_mentions(spark, tables_dir))


def approx_distinct_authors_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return authors.approx_distinct_authors_per_language(_mentions(spark, tables_dir))


def top_authors_per_language(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return authors.top_authors_per_language(_mentions(spark, tables_dir), k)


def approx_score_quantiles_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return authors.approx_score_quantiles_per_language(_mentions(spark, tables_dir))


def monthly_mention_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_mention_volume(_mentions(spark, tables_dir))


def monthly_sentiment_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_sentiment_moving_average(_mentions(spark, tables_dir))


def monthly_sentiment_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_sentiment_change(trends.monthly_sentiment(_mentions(spark, tables_dir)))


def monthly_language_rank(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return trends.monthly_language_rank(_mentions(spark, tables_dir), k)


def validate_stored_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the store that break a rule, written to a quarantine table."""
    t = Tables(spark, tables_dir)
    vocab = t.vocabulary
    failing = quality.validate_stored_comments(t.store(), vocab.communities, vocab.terms)
    return write_quarantine(failing, f"{run_dir(spark, 'quarantine')}/stored_comments")


def stored_table_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.stored_table_inventory(Tables(spark, tables_dir).store())


def author_language_switching(spark: SparkSession, tables_dir: str) -> DataFrame:
    return authors.language_switching(_mentions(spark, tables_dir))


def community_author_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return authors.community_overlap(Tables(spark, tables_dir).store())


def language_pair_sentiment_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a pair's shared comments differ in tone from each language's mean."""
    means = language_stats(spark, tables_dir).select("language", "avg_sentiment")
    gap = co_mentioned_languages(spark, tables_dir)
    for side in "ab":
        mean = means.select(F.col("language").alias(f"language_{side}"), F.col("avg_sentiment").alias(f"mean_{side}"))
        gap = gap.join(mean, f"language_{side}")
    gaps = [(F.col("avg_sentiment") - F.col(f"mean_{side}")).alias(f"gap_{side}") for side in "ab"]
    return gap.select("language_a", "language_b", "comments", "avg_sentiment", "mean_a", "mean_b", *gaps)


def subreddit_monthly_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments and their mean sentiment per community and month."""
    comments = mentions.comment_sentiment(Tables(spark, tables_dir).store())
    months = comments.groupBy("subreddit", month_bucket("createdTimestamp").alias("time"))
    return months.agg(F.count(F.lit(1)).alias("comments"), F.avg("legacy_sentiment").alias("sentiment"))


def fair_language_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each community's languages, ranked so that a few lucky mentions don't lead."""
    return confidence.fair_ranking(_mentions(spark, tables_dir))


def sentiment_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How sure each mean sentiment is."""
    return confidence.sentiment_intervals(Tables(spark, tables_dir).store())


def opinion_turning_points(spark: SparkSession, tables_dir: str, cut_cost: int = phases.CUT_COST) -> DataFrame:
    """When the opinion on each language turned."""
    return phases.sentiment_phases(_mentions(spark, tables_dir), cut_cost)


def language_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who stays with a language, by the month of their first mention."""
    return authors.language_retention(_mentions(spark, tables_dir))


def adjusted_language_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How languages compare once harsh communities and grumpy authors are accounted for."""
    return adjustment.adjusted_sentiment(_mentions(spark, tables_dir))


def incremental_language_stats(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Language statistics by month and overall, built up one stored table at a time."""
    stored = Tables(spark, tables_dir).store()
    root = root or run_dir(spark, "language-stats")
    for (table,) in stored.select("table_name").distinct().collect():
        partials.add_table(stored.where(F.col("table_name") == table), root, table)
    return partials.merged_stats(spark, root)
