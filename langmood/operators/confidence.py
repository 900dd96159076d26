"""How much the mean sentiment of a group of mentions can be trusted."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from langmood.operators.mentions import explode_mentions
from langmood.session import share_package

RESAMPLES = 5000
_AT_ONCE = 1_000_000


def fair_ranking(mentions: DataFrame) -> DataFrame:
    """Languages of each community, ranked by means drawn toward the overall mean.

    How far pairs of a language and a community really differ is estimated
    from all of them: the spread between their means, less what chance alone
    would give. A pair's own mean counts the more, the more mentions it has.
    """
    pairs = mentions.groupBy("subreddit", "language").agg(
        F.count(F.lit(1)).alias("mentions"), F.avg("sentiment").alias("avg_sentiment"), F.sum(F.col("sentiment").cast("double") ** 2).alias("squares")
    )
    # one row for each pair of a language and a community, so these windows over all stay small
    everything = Window.partitionBy(F.lit(0))
    total = lambda column: F.sum(column).over(everything)
    n, a = F.col("mentions").cast("double"), F.col("avg_sentiment")
    known = pairs.select(
        "*",
        F.count(F.lit(1)).over(everything).alias("G"),
        total(n).alias("N"),
        total(n * n).alias("N2"),
        (total(n * a) / total(n)).alias("m"),
        total(F.col("squares") - n * a * a).alias("within"),
    ).withColumn("between", total(n * (a - F.col("m")) ** 2))
    G, N, m = F.col("G"), F.col("N"), F.col("m")
    W = F.greatest(F.lit(0.0), F.col("within")) / (N - G)
    T = F.greatest(F.lit(0.0), (F.col("between") / (G - 1) - W) / ((N - F.col("N2") / N) / (G - 1)))
    estimated = known.select("*", F.when((G > 1) & (N > G), W).alias("W"), F.when((G > 1) & (N > G), T).alias("T"))
    drawn = (n * F.col("T") * a + F.col("W") * m) / (n * F.col("T") + F.col("W"))
    adjusted = estimated.withColumn("adjusted_sentiment", F.when(F.col("T") > 0, drawn).otherwise(m))
    order = Window.partitionBy("subreddit").orderBy(F.desc(F.round("adjusted_sentiment", 9)), "language")
    return adjusted.select("subreddit", F.row_number().over(order).alias("rank"), "language", "mentions", "avg_sentiment", "adjusted_sentiment")


def _interval(group: pd.DataFrame, name: str, resamples: int) -> tuple[float, float]:
    """The 2.5% and 97.5% quantiles of a group's mean over resamples of its comments.

    Drawing comments with replacement draws each about Poisson(1) times, so
    the comments that are alike are drawn Poisson(their number) times together.
    """
    random = np.random.Generator(np.random.PCG64(int.from_bytes(hashlib.sha256(name.encode()).digest()[:8], "little")))
    mentions, sentiment, comments = (group[c].to_numpy() for c in ("mentions", "sentiment", "comments"))
    means = []
    step = max(1, _AT_ONCE // len(group))
    for start in range(0, resamples, step):
        weights = random.poisson(comments, (min(step, resamples - start), len(group))) * mentions
        drawn = weights.sum(axis=1)
        means.append((weights @ sentiment)[drawn > 0] / drawn[drawn > 0])
    means = np.concatenate(means)
    if not len(means):
        means = np.array([(mentions * comments) @ sentiment / (mentions @ comments)])
    return tuple(np.quantile(means, [0.025, 0.975]))


def sentiment_intervals(stored: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Mean sentiment with a 95% interval, for each language and each language in a community.

    Comments are resampled, not mentions, since the mentions of a comment
    share its sentiment; rows that are equal in all columns are one comment.
    Comments with equally many mentions and equal sentiment are alike, so only
    their numbers are needed: one aggregate over all comments, then a few rows
    for each group. The same comments always give the same interval.
    """
    one = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in stored.columns])
    other = F.xxhash64(F.lit(1), *[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in stored.columns])
    mentions = explode_mentions(stored.withColumn("comment", F.struct(one, other)), "legacy", "comment")
    comments = mentions.groupBy("language", "subreddit", "comment", "sentiment").agg(F.count(F.lit(1)).alias("mentions"))
    alike = comments.groupBy("language", "subreddit", "sentiment", "mentions").agg(F.count(F.lit(1)).alias("comments"))
    overall = alike.groupBy("language", F.lit(None).cast("string").alias("subreddit"), "sentiment", "mentions").agg(F.sum("comments").alias("comments"))

    def intervals(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["sentiment", "mentions"])
        language, subreddit = group["language"].iloc[0], group["subreddit"].iloc[0]
        low, high = _interval(group, f"{language}\0{subreddit}", resamples)
        total = int((group["mentions"] * group["comments"]).sum())
        mean = float((group["mentions"] * group["comments"] * group["sentiment"]).sum()) / total
        return pd.DataFrame([(language, subreddit, total, mean, low, high)], columns=["language", "subreddit", "mentions", "avg_sentiment", "low", "high"])

    share_package(stored.sparkSession)
    groups = alike.select("language", "subreddit", "sentiment", "mentions", "comments").unionByName(overall)
    return groups.groupBy("language", "subreddit").applyInPandas(intervals, "language string, subreddit string, mentions long, avg_sentiment double, low double, high double")
