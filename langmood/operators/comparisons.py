"""What comments say about one language next to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from langmood.functions.sentiment import class_of_tokens
from langmood.operators.ingest import importable_tokens, with_keywords
from langmood.sources.staging import staged
from langmood.vocabulary import Vocabulary


def head_to_head(comments: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Wins, losses and ties of every two languages that a comment names.

    A language's rating within a comment is the mean class of the sentences
    that name it, each counted once. Ratings are compared as fractions, so
    equal ones always tie. ``comments`` holds one raw row per comment.
    """
    sentences = importable_tokens(comments, vocab).select("comment_id", F.explode("_toks").alias("tokens"))
    scored = sentences.select("comment_id", "tokens", F.array_join("tokens", " ").alias("sentence"), class_of_tokens(F.col("tokens"), vocab.lexicon).alias("class"))
    named = with_keywords(scored, F.col("tokens"), vocab.terms, text="sentence")
    ratings = (
        named.select("comment_id", "class", F.explode(F.array_distinct("keywords")).alias("language"))
        .groupBy("comment_id", "language")
        .agg(F.sum("class").alias("total"), F.count(F.lit(1)).alias("sentences"))
    )
    per_comment = ratings.groupBy("comment_id").agg(F.sort_array(F.collect_list(F.struct("language", "total", "sentences"))).alias("rated"))
    pairs = per_comment.select(F.posexplode("rated").alias("at", "a"), "rated").select("a", F.explode(F.slice("rated", F.col("at") + 2, F.size("rated"))).alias("b"))
    ahead = F.col("a.total") * F.col("b.sentences") - F.col("b.total") * F.col("a.sentences")
    return pairs.groupBy(F.col("a.language").alias("language_a"), F.col("b.language").alias("language_b")).agg(
        F.count(F.lit(1)).alias("comments"), F.count_if(ahead > 0).alias("wins_a"), F.count_if(ahead < 0).alias("wins_b"), F.count_if(ahead == 0).alias("ties")
    )


def distinctive_words(comments: DataFrame, vocab: Vocabulary, min_comments: int = 40, top: int = 20) -> DataFrame:
    """The words that stand out in comments naming a language.

    ``lift`` is how much more often comments naming the language hold the
    word than all comments do. Words consist of letters and are no term
    themselves. All counts come from one aggregate: besides its own, each
    comment counts for the empty word and for no language, which give the
    totals. ``comments`` holds one raw row per comment.
    """
    tokens = importable_tokens(comments, vocab).select(F.array_distinct("keywords").alias("languages"), F.array_distinct(F.flatten("_toks")).alias("tokens"))
    words = F.filter("tokens", lambda t: t.rlike(r"\A\p{L}+\z"))
    used = tokens.select("languages", F.explode(F.array_append(words, F.lit(""))).alias("word"))
    used = used.select("word", F.explode(F.array_append("languages", F.lit(None))).alias("language"))
    counted = used.groupBy("word", "language").agg(F.count(F.lit(1)).alias("n"))
    counts = staged(counted.where((F.col("n") >= min_comments) | (F.col("word") == "")), "word-counts")
    if isinstance(vocab.terms, DataFrame):
        candidates = counts.join(vocab.terms.select(F.col("term").alias("word")), "word", "left_anti")
    else:
        candidates = counts.where(~F.col("word").isin(list(vocab.terms)))

    everywhere, total = F.col("language").isNull(), F.col("word") == ""
    pairs = candidates.where(~everywhere & ~total).withColumnRenamed("n", "comments")
    of_word = counts.where(everywhere & ~total).select("word", F.col("n").alias("word_comments"))
    of_language = counts.where(~everywhere & total).select("language", F.col("n").alias("naming"))
    of_all = counts.where(everywhere & total).select("n").scalar()
    # a language's own totals are the same for all its words, so this fraction gives the order of lifts
    order = Window.partitionBy("language").orderBy(F.desc(F.col("comments") / F.col("word_comments")), "word")
    lift = (F.col("comments") / F.col("naming")) / (F.col("word_comments") / of_all)
    ranked = pairs.join(of_word, "word").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(of_language, "language").select("language", "rank", "word", "comments", "word_comments", lift.alias("lift"))
