"""Per-body and per-sentence text tables over raw comments: tokens, keywords,
sentences, sentence classes, over-long sentences and lexicon coverage.

Raw rows that share ``(comment_id, ingested_at)`` are copies of each other,
so these tables work on one row per such pair. Only the key and the body
enter that de-duplication shuffle. Repeats are few, so rows are dealt out by
key first and sorted once, after the exchange.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langmood.functions.sentiment import MAX_SENTENCE_TOKENS, NEUTRAL, class_of_tokens
from langmood.functions.text import split_sentences, tokenize, tokenize_lowered
from langmood.operators.ingest import with_keywords

KEY = ["comment_id", "ingested_at"]


def distinct_bodies(raw: DataFrame, *extra: str) -> DataFrame:
    """One row per ``(comment_id, ingested_at)`` with a non-null body."""
    return raw.where(F.col("body").isNotNull()).select(*KEY, "body", *extra).repartition(*KEY).dropDuplicates(KEY)


def tokenize_text(raw: DataFrame) -> DataFrame:
    bodies = distinct_bodies(raw).select(*KEY, tokenize("body").alias("tokens"))
    return bodies.select(*KEY, "tokens", F.size("tokens").alias("n_tokens"))


def keywords_per_body(raw: DataFrame, terms) -> DataFrame:
    bodies = with_keywords(distinct_bodies(raw), tokenize("body"), terms)
    return bodies.select(*KEY, "keywords", F.size("keywords").alias("n_keywords"))


def sentence_table(raw: DataFrame) -> DataFrame:
    """One row per sentence: key, 0-based position and exact sentence text."""
    return distinct_bodies(raw).select(
        *KEY, F.posexplode(split_sentences("body")).alias("position", "sentence")
    )


def sentence_sentiment(
    raw: DataFrame, lexicon: Mapping[str, int], max_tokens: int = MAX_SENTENCE_TOKENS
) -> DataFrame:
    """Class of every sentence by the lexicon, with its token count."""
    lowered = distinct_bodies(raw).select(
        *KEY, F.posexplode(split_sentences(F.lower("body"))).alias("position", "sentence")
    )
    toks = lowered.select(*KEY, "position", tokenize_lowered(F.col("sentence")).alias("tokens"))
    return toks.select(
        *KEY,
        F.col("position").cast("int").alias("position"),
        F.size("tokens").alias("n_tokens"),
        class_of_tokens(F.col("tokens"), lexicon, max_tokens).alias("sentence_class"),
    )


def long_sentences(raw: DataFrame, max_tokens: int = MAX_SENTENCE_TOKENS) -> DataFrame:
    """Sentences over the token limit; they are scored neutral."""
    lowered = distinct_bodies(raw).select(
        *KEY, F.posexplode(split_sentences(F.lower("body"))).alias("position", "sentence")
    )
    return (
        lowered.select(
            *KEY,
            F.col("position").cast("int").alias("position"),
            F.size(tokenize_lowered(F.col("sentence"))).alias("n_tokens"),
        )
        .where(F.col("n_tokens") > max_tokens)
        .withColumn("sentence_class", F.lit(NEUTRAL))
    )


def lexicon_coverage(importable: DataFrame, lexicon: Mapping[str, int], max_tokens: int = MAX_SENTENCE_TOKENS) -> DataFrame:
    """Per community: sentences of importable comments, how many the lexicon
    can score (within the limit and with a lexicon word) and how many are
    too long. ``importable`` holds the raw rows the import keeps (see
    ``ingest.importable_rows``). Counts come from per-comment array sizes,
    with no explode."""
    words = sorted(lexicon)
    per_comment = (
        importable.select(*KEY, F.lower("subreddit").alias("subreddit"), "body")
        .dropDuplicates(KEY)
        .select(
            "subreddit",
            F.transform(split_sentences(F.lower("body")), lambda s: tokenize_lowered(s)).alias("sents"),
        )
    )

    def scorable(toks):
        has_word = F.exists(toks, lambda t: t.isin(words)) if words else F.lit(False)
        return (F.size(toks) <= max_tokens) & has_word

    return per_comment.groupBy("subreddit").agg(
        F.sum(F.size("sents")).cast("bigint").alias("sentences"),
        F.sum(F.size(F.filter("sents", scorable))).cast("bigint").alias("scored_sentences"),
        F.sum(F.size(F.filter("sents", lambda t: F.size(t) > max_tokens))).cast("bigint").alias(
            "long_sentences"
        ),
    )
