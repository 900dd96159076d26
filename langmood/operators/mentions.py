"""From stored comments to language mentions.

A stored comment holds its keywords and sentence classes as comma-joined
texts. Decoding gives typed lists; a mention is one keyword occurrence and
carries its comment's sentiment. Repeated keywords each count and every
language of a comment gets that whole comment's sentiment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langmood.functions.lists import decode_ints, decode_strings, encode_list
from langmood.functions.sentiment import legacy_comment_sentiment, mean_comment_sentiment

LEGACY = "legacy"
MEAN = "mean"


def decode_lists(stored: DataFrame) -> DataFrame:
    """Stored rows plus typed ``keywords`` and ``sentence_classes``."""
    return stored.withColumn("keywords", decode_strings("keywordList")).withColumn(
        "sentence_classes", decode_ints("sentiment")
    )


def encode_lists(annotated: DataFrame) -> DataFrame:
    """Annotated rows plus the stored texts ``keywordList`` and ``sentiment``."""
    return annotated.withColumn("keywordList", encode_list("keywords")).withColumn(
        "sentiment", encode_list("sentence_classes")
    )


def comment_sentiment(stored: DataFrame) -> DataFrame:
    """Stored rows plus ``legacy_sentiment`` (int) and ``mean_sentiment``."""
    classes = decode_ints("sentiment")
    return stored.withColumn(
        "legacy_sentiment", legacy_comment_sentiment(classes, F.col("sentiment"))
    ).withColumn("mean_sentiment", mean_comment_sentiment(classes))


def sentiment_of(mode: str):
    classes = decode_ints("sentiment")
    if mode == LEGACY:
        return legacy_comment_sentiment(classes, F.col("sentiment"))
    if mode == MEAN:
        return mean_comment_sentiment(classes)
    raise ValueError(f"mode must be {LEGACY!r} or {MEAN!r}, got {mode!r}")


def explode_mentions(stored: DataFrame, mode: str = LEGACY, *extra: str) -> DataFrame:
    """One row per keyword occurrence of each stored comment.

    ``mode="legacy"`` gives the stored reports' integer comment sentiment,
    ``mode="mean"`` the true mean of the sentence classes as a double.
    ``extra`` names further stored columns to carry along.
    """
    return stored.select(
        F.explode(decode_strings("keywordList")).alias("language"),
        "subreddit",
        "author",
        F.col("createdTimestamp").alias("created_utc"),
        "score",
        F.col("timesGilded").alias("gilded"),
        sentiment_of(mode).alias("sentiment"),
        *extra,
    )


def filter_languages(mentions: DataFrame, languages) -> DataFrame:
    """Mentions of the given languages (a cohort, say)."""
    return mentions.where(F.col("language").isin(sorted(set(languages))))
