"""Compare languages as if the same people in the same communities had rated them all.

A mention's sentiment is modelled as the overall mean plus an effect of its
language, its community and its author. The effects minimize the squared
errors plus the effects' own squares, so those with few mentions stay small.

Given the others, an author's effect has a closed form. Putting it into the
equations leaves one unknown for each language and community, however many
authors there are. Spark sums up the coefficients in one pass; what is
solved on the driver is a matrix as wide as both vocabularies together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langmood.operators.authors import DELETED_AUTHOR

_MENTIONS, _SENTIMENT = ("total", "mentions"), ("total", "sentiment")


def _amounts():
    """What a group of mentions adds to each unknown and to the totals."""
    entry = lambda kind, name, amount: F.struct(F.lit(kind).alias("kind"), name.alias("name"), F.col(amount).cast("double").alias("amount"))
    return F.array(
        entry("language", F.col("language"), "n"),
        entry("subreddit", F.col("subreddit"), "n"),
        entry("total", F.lit("mentions"), "n"),
        entry("total", F.lit("sentiment"), "s"),
    )


def _products(groups: DataFrame, by_author: bool) -> DataFrame:
    """Sums of a * b / ``weight`` over all groups, for each two entries of ``amounts``."""
    pairs = groups.select("weight", "amounts", F.explode("amounts").alias("a")).select("weight", "a", F.explode("amounts").alias("b"))
    product = F.sum(F.col("a.amount") * F.col("b.amount") / F.col("weight"))
    return pairs.groupBy(F.struct("a.kind", "a.name").alias("a"), F.struct("b.kind", "b.name").alias("b")).agg(product.alias("product")).withColumn("by_author", F.lit(by_author))


def adjusted_sentiment(mentions: DataFrame) -> DataFrame:
    """Each language's ``mentions``, plain mean and mean adjusted for who spoke and where.

    Removed accounts have no author effect. An empty table gives no rows.
    """
    size, total = F.count(F.lit(1)).alias("n"), F.sum("sentiment").alias("s")
    cells = mentions.groupBy("author", "language", "subreddit").agg(size, total)
    places = cells.groupBy("language", "subreddit").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    entries = cells.where(F.col("author") != DELETED_AUTHOR).select("author", F.explode(_amounts()).alias("e"))
    entries = entries.groupBy("author", "e.kind", "e.name").agg(F.sum("e.amount").alias("amount"))
    people = entries.groupBy("author").agg(
        F.collect_list(F.struct("kind", "name", "amount")).alias("amounts"),
        (1 + F.max(F.when((F.col("kind") == "total") & (F.col("name") == "mentions"), F.col("amount")))).alias("weight"),
    )
    sums = _products(places.select(F.col("n").alias("weight"), _amounts().alias("amounts")), False).unionByName(_products(people, True))
    found = {(r["by_author"], tuple(r["a"]), tuple(r["b"])): r["product"] for r in sums.collect()}

    effects = sorted({a for _, a, _ in found if a[0] != "total"})
    plain = lambda a, b: found.get((False, a, b), 0.0)
    authors = lambda a, b: found.get((True, a, b), 0.0)
    rows = []
    if effects:
        count = plain(_MENTIONS, _MENTIONS)
        mean = plain(_MENTIONS, _SENTIMENT) / count
        left = np.array([[plain(a, b) - authors(a, b) for b in effects] for a in effects]) + np.eye(len(effects))
        above = lambda of, a: of(a, _SENTIMENT) - mean * of(a, _MENTIONS)
        solved = np.linalg.solve(left, [above(plain, a) - above(authors, a) for a in effects])
        # the sums of the communities' and the authors' effects over all mentions
        of_places = sum(plain(a, _MENTIONS) * x for a, x in zip(effects, solved) if a[0] == "subreddit")
        of_authors = above(authors, _MENTIONS) - sum(authors(a, _MENTIONS) * x for a, x in zip(effects, solved))
        common = mean + (of_places + of_authors) / count
        for a, x in zip(effects, solved):
            if a[0] == "language":
                n = plain(a, _MENTIONS)
                rows.append((a[1], round(n), plain(a, _SENTIMENT) / n, float(common + x)))
    return mentions.sparkSession.createDataFrame(rows, "language string, mentions long, avg_sentiment double, adjusted_sentiment double")
