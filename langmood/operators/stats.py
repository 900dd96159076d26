"""Aggregates over mentions: per-language and per-pair statistics, support
thresholds, extremes and further per-language summaries.

Every aggregate here is a hash aggregate with a partial (map-side) step, so
a language or community holding a large share of the mentions is reduced
inside each task before the shuffle. Results are bounded by the vocabulary
(languages x communities), which is what makes the windows over them cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from langmood.functions.lists import decode_ints, decode_strings
from langmood.functions.sentiment import legacy_comment_sentiment, mean_comment_sentiment

DELETED_AUTHOR = "[deleted]"


def _means() -> list[Column]:
    return [
        F.avg("score").alias("avg_score"),
        F.avg("gilded").alias("avg_gilded"),
        F.avg("sentiment").alias("avg_sentiment"),
    ]


def language_stats(mentions: DataFrame, with_count: bool = False) -> DataFrame:
    """Mean score, gildings and sentiment per language (count optional)."""
    aggs = _means() + ([F.count(F.lit(1)).alias("mentions")] if with_count else [])
    return mentions.groupBy("language").agg(*aggs)


def language_subreddit_stats(mentions: DataFrame) -> DataFrame:
    """The same means plus the mention count per language and community."""
    return mentions.groupBy("language", "subreddit").agg(
        *_means(), F.count(F.lit(1)).alias("mentions")
    )


def filter_min_support(pairs: DataFrame, threshold: int = 40) -> DataFrame:
    """Pairs with at least ``threshold`` mentions."""
    return pairs.where(F.col("mentions") >= threshold)


def extreme_per_subreddit(pairs: DataFrame, highest: bool, threshold: int = 40) -> DataFrame:
    """Per community, the language with the lowest (or highest) mean
    sentiment among pairs with enough support; ties go to the language
    first in code-point order. Ordered by community."""
    order = F.desc("avg_sentiment") if highest else F.asc("avg_sentiment")
    w = Window.partitionBy("subreddit").orderBy(order, F.asc("language"))
    return (
        filter_min_support(pairs, threshold)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("subreddit", "language", "avg_sentiment")
        .orderBy("subreddit")
    )


def cross_community_pairs(
    pairs: DataFrame, cases: tuple[tuple[str, str], ...] = (("c++", "java"), ("java", "cpp"))
) -> DataFrame:
    """Pair statistics of selected (language, community) pairs."""
    cond = F.lit(False)
    for language, subreddit in cases:
        cond = cond | ((F.col("language") == language) & (F.col("subreddit") == subreddit))
    return pairs.where(cond)


def pair_stats_with_totals(mentions: DataFrame) -> DataFrame:
    """Counts and mean sentiment per (language, community), per language
    (community null) and overall (both null), as one ROLLUP."""
    return mentions.rollup("language", "subreddit").agg(
        F.count(F.lit(1)).alias("mentions"), F.avg("sentiment").alias("avg_sentiment")
    )


def language_sentiment_spread(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy("language").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.stddev_pop("sentiment").alias("stddev_sentiment"),
        F.min("sentiment").alias("min_sentiment"),
        F.max("sentiment").alias("max_sentiment"),
        F.avg(F.when(F.col("sentiment") < 2, 1.0).otherwise(0.0)).alias("negative_share"),
        F.avg(F.when(F.col("sentiment") > 2, 1.0).otherwise(0.0)).alias("positive_share"),
    )


def gilded_share_per_language(mentions: DataFrame) -> DataFrame:
    gilded = F.col("gilded") > 0
    return (
        mentions.groupBy("language")
        .agg(
            F.count(F.lit(1)).alias("mentions"),
            F.sum(F.when(gilded, 1).otherwise(0)).cast("bigint").alias("gilded_mentions"),
            F.avg(F.when(gilded, F.col("score"))).alias("avg_score_gilded"),
        )
        .withColumn("gilded_share", F.col("gilded_mentions") / F.col("mentions"))
        .select("language", "mentions", "gilded_mentions", "gilded_share", "avg_score_gilded")
    )


def score_weighted_language_sentiment(mentions: DataFrame) -> DataFrame:
    """Sentiment weighted by max(score, 0); null when the weights sum to 0."""
    weight = F.greatest(F.col("score"), F.lit(0))
    return (
        mentions.groupBy("language")
        .agg(
            F.count(F.lit(1)).alias("mentions"),
            F.sum(weight).cast("bigint").alias("total_weight"),
            F.sum(weight.cast("double") * F.col("sentiment")).alias("_weighted"),
        )
        .withColumn(
            "weighted_sentiment",
            F.when(F.col("total_weight") != 0, F.col("_weighted") / F.col("total_weight")),
        )
        .select("language", "mentions", "total_weight", "weighted_sentiment")
    )


def language_mention_counts(stored: DataFrame) -> DataFrame:
    """Mentions, comments naming the language and communities naming it.

    Computed from per-comment keyword counts, so each comment contributes
    one row per distinct language rather than one per occurrence.
    """
    per_comment = stored.select(
        "subreddit", F.explode(_keyword_counts(decode_strings("keywordList"))).alias("kc")
    ).select("subreddit", F.col("kc.language").alias("language"), F.col("kc.n").alias("n"))
    return per_comment.groupBy("language").agg(
        F.sum("n").cast("bigint").alias("mentions"),
        F.count(F.lit(1)).alias("comments"),
        F.countDistinct("subreddit").alias("subreddits"),
    )


def _keyword_counts(keywords: Column) -> Column:
    """array<struct<language, n>>: each distinct keyword with its count."""
    return F.transform(
        F.array_distinct(keywords),
        lambda k: F.named_struct(
            F.lit("language"), k, F.lit("n"), F.size(F.filter(keywords, lambda x: x == k))
        ),
    )


def subreddit_language_share(mentions: DataFrame) -> DataFrame:
    counts = mentions.groupBy("subreddit", "language").agg(F.count(F.lit(1)).alias("mentions"))
    w = Window.partitionBy("subreddit")
    return counts.withColumn("share", F.col("mentions") / F.sum("mentions").over(w))


def subreddit_sentiment_summary(stored: DataFrame) -> DataFrame:
    legacy = legacy_comment_sentiment(decode_ints("sentiment"), F.col("sentiment"))
    return stored.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("comments"),
        F.avg(legacy).alias("avg_sentiment"),
        F.avg("score").alias("avg_score"),
        F.sum(F.when(F.col("timesGilded") > 0, 1).otherwise(0)).cast("bigint").alias("gilded_comments"),
    )


def sentence_class_histogram(stored: DataFrame) -> DataFrame:
    """Per (language, class): classes of the comments of its mentions.

    Each comment is reduced to (class, count) pairs first, so a mention
    contributes at most one row per distinct class, not one per sentence.
    """
    classes = decode_ints("sentiment")
    class_counts = F.transform(
        F.filter(F.array_distinct(classes), lambda c: c.isNotNull()),
        lambda c: F.named_struct(
            F.lit("sentence_class"), c, F.lit("n"), F.size(F.filter(classes, lambda x: x == c))
        ),
    )
    rows = (
        stored.select(
            F.explode(decode_strings("keywordList")).alias("language"), class_counts.alias("cc")
        )
        .select("language", F.explode("cc").alias("c"))
        .select("language", F.col("c.sentence_class").alias("sentence_class"), F.col("c.n").alias("n"))
    )
    return rows.groupBy("language", "sentence_class").agg(F.sum("n").cast("bigint").alias("sentences"))


def co_mentioned_languages(stored: DataFrame) -> DataFrame:
    """For every unordered pair of languages named together, the number of
    stored comments naming both and their mean legacy sentiment.

    A comment yields one row per pair of its distinct keywords; that is at
    most |V|(|V|-1)/2 rows for a vocabulary V, whatever the comment length.
    """
    kws = F.array_sort(F.array_distinct(decode_strings("keywordList")))
    legacy = legacy_comment_sentiment(decode_ints("sentiment"), F.col("sentiment"))
    per_comment = stored.select(kws.alias("kws"), legacy.alias("s"))
    pairs = per_comment.select(
        F.posexplode("kws").alias("i", "language_a"), "kws", "s"
    ).select(
        "language_a",
        F.explode(F.slice("kws", F.col("i") + 2, F.size("kws"))).alias("language_b"),
        "s",
    )
    return pairs.groupBy("language_a", "language_b").agg(
        F.count(F.lit(1)).alias("comments"), F.avg("s").alias("avg_sentiment")
    )
