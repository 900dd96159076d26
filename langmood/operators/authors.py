"""Who talks about each language: exact and estimated distinct authors and
the most active authors per language. Removed accounts ('[deleted]') are
not people and are left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from langmood.functions.time import month_bucket, utc_day

DELETED_AUTHOR = "[deleted]"


def _person():
    return F.when(F.col("author") != DELETED_AUTHOR, F.col("author"))


def distinct_authors_per_language(mentions: DataFrame) -> DataFrame:
    """Exact distinct authors; Spark plans it as a two-level aggregate
    (language, author) then language, so no task holds a language's
    author set."""
    return mentions.groupBy("language").agg(F.countDistinct(_person()).alias("authors"))


def approx_distinct_authors_per_language(mentions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate: one fixed-size sketch per language and task,
    merged once per language, so cost does not grow with the author count."""
    return mentions.groupBy("language").agg(
        F.approx_count_distinct(_person(), rsd=rsd).cast("double").alias("authors_estimate")
    )


def top_authors_per_language(mentions: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` authors with most mentions of each language, ties by name.

    The rank filter lets Spark keep only the top ``k`` rows per language in
    each task before the shuffle (a partial window group limit), so a
    language with very many authors does not land whole on one task.
    """
    counts = (
        mentions.where(F.col("author") != DELETED_AUTHOR)
        .groupBy("language", "author")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    w = Window.partitionBy("language").orderBy(F.desc("mentions"), F.asc("author"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("language", "rank", "author", "mentions")
    )


def approx_score_quantiles_per_language(mentions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of mention scores.

    ``percentile_approx`` keeps a bounded quantile summary per language and
    task (relative rank error 1/accuracy) and always returns an observed
    value.
    """
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (
        mentions.groupBy("language")
        .agg(F.count(F.lit(1)).alias("mentions"), q.alias("_q"))
        .select(
            "language",
            "mentions",
            F.col("_q")[0].cast("bigint").alias("score_p50"),
            F.col("_q")[1].cast("bigint").alias("score_p90"),
            F.col("_q")[2].cast("bigint").alias("score_p99"),
        )
    )


def language_switching(mentions: DataFrame) -> DataFrame:
    """Per author and month: the languages mentioned, the main one and the
    main one of the author's latest earlier month. Mentions are first reduced
    to one row per author, month and language."""
    counts = (
        mentions.where(F.col("author") != DELETED_AUTHOR)
        .groupBy("author", month_bucket("created_utc").alias("time"), "language")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    months = counts.groupBy("author", "time").agg(
        F.array_sort(F.collect_list("language")).alias("languages"),
        F.min(F.struct(-F.col("mentions"), "language"))["language"].alias("main_language"),
    )
    earlier = F.lag("main_language").over(Window.partitionBy("author").orderBy("time"))
    switched = F.coalesce(F.col("previous_language") != F.col("main_language"), F.lit(False))
    return months.withColumn("previous_language", earlier).withColumn("switched", switched)


def community_overlap(stored: DataFrame) -> DataFrame:
    """Authors that each two communities share. An author's communities are
    bounded by the list that the import keeps, so are the pairs per author."""
    members = stored.where(F.col("author") != DELETED_AUTHOR).select("author", "subreddit").distinct()
    sizes = members.groupBy("subreddit").agg(F.count(F.lit(1)).alias("authors"))
    listed = members.groupBy("author").agg(F.array_sort(F.collect_list("subreddit")).alias("all"))
    pairs = listed.select(F.posexplode("all").alias("at", "subreddit_a"), "all")
    pairs = pairs.select("subreddit_a", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("subreddit_b"))
    shared = pairs.groupBy("subreddit_a", "subreddit_b").agg(F.count(F.lit(1)).alias("shared_authors"))
    for side in "ab":
        shared = shared.join(sizes.select(F.col("subreddit").alias(f"subreddit_{side}"), F.col("authors").alias(f"authors_{side}")), f"subreddit_{side}")
    either = F.col("authors_a") + F.col("authors_b") - F.col("shared_authors")
    return shared.select("subreddit_a", "subreddit_b", "authors_a", "authors_b", "shared_authors", (F.col("shared_authors") / either).alias("jaccard"))


def language_retention(mentions: DataFrame) -> DataFrame:
    """How many of the people who join a language in a month still mention it later.

    A person joins in the month of their first mention. Each person's months
    are reduced to a set before anything else, so repeats cost nothing and no
    group holds more than one number for each calendar month.
    """
    day = utc_day("created_utc")
    months = (
        mentions.where(F.col("author") != DELETED_AUTHOR)
        .groupBy("language", "author")
        .agg(F.collect_set(F.year(day) * 12 + F.month(day) - 1).alias("months"))
    )
    active = (
        months.select("language", F.array_min("months").alias("first"), F.explode("months").alias("month"))
        .groupBy("language", "first", (F.col("month") - F.col("first")).alias("months_later"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    # everybody is active in the month of joining
    joined = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("language", "first"))
    first_month = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.pmod("first", F.lit(12)) + 1)
    return active.select("language", first_month.alias("first_month"), "months_later", joined.alias("joined"), "active").withColumn("share", F.col("active") / F.col("joined"))
