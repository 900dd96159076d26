"""Cut each language's months into phases of steady sentiment."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langmood.functions.time import month_bucket
from langmood.session import share_package

CUT_COST = 12


def best_cuts(counts: list[int], sums: list[int], squares: list[int], cut_cost: int | Fraction = CUT_COST) -> list[int]:
    """First month of each phase but the first, for the cheapest way of cutting.

    A way costs the squared distance of all values from their phase's mean, in
    units of the overall variance, plus ``cut_cost`` a cut. Equal costs go to
    fewer cuts, then to the earliest first difference. Arithmetic is exact.
    """
    total, mass = sum(counts), sum(sums)
    variance = Fraction(total * sum(squares) - mass * mass, total * total)
    if not variance:
        return []
    months = len(counts)
    # the distance from the means is a constant less this for each phase
    best: list[tuple[Fraction, int, list[int]]] = [(Fraction(0), 0, [])] * (months + 1)
    for start in range(months - 1, -1, -1):
        n = s = 0
        ways = []
        for end in range(start + 1, months + 1):
            n, s = n + counts[end - 1], s + sums[end - 1]
            cost, cuts, later = best[end]
            cut = end < months
            ways.append((cost - Fraction(s * s, n) / variance + cut * cut_cost, cuts + cut, [end, *later] if cut else []))
        best[start] = min(ways)
    return best[0][2]


def sentiment_phases(mentions: DataFrame, cut_cost: int = CUT_COST) -> DataFrame:
    """One row per phase: its months, mentions, mean sentiment and change from the phase before.

    Mentions are first summed up by month, so that what is cut is a short
    series for each language. ``mentions`` has whole-numbered sentiment.
    """
    sentiment = F.col("sentiment").cast("long")
    monthly = mentions.groupBy("language", month_bucket("created_utc").alias("time")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(sentiment).alias("s"), F.sum(sentiment * sentiment).alias("q")
    )

    def phases(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("time")
        n, s, q = (months[c].tolist() for c in "nsq")
        edges = [0, *best_cuts(n, s, q, cut_cost), len(n)]
        rows, before = [], None
        for phase, (start, end) in enumerate(zip(edges, edges[1:]), 1):
            mean = sum(s[start:end]) / sum(n[start:end])
            rows.append((months["language"].iloc[0], phase, months["time"].iloc[start], months["time"].iloc[end - 1], sum(n[start:end]), mean, None if before is None else mean - before))
            before = mean
        return pd.DataFrame(rows, columns=["language", "phase", "from_time", "to_time", "mentions", "sentiment", "change"])

    share_package(mentions.sparkSession)
    return monthly.groupBy("language").applyInPandas(phases, "language string, phase int, from_time string, to_time string, mentions long, sentiment double, change double")
