"""Rankings, intervals, phases, growing statistics and comment history against plain recomputation."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from langmood.operators import confidence, phases
from langmood.plans import analyze, raw_text
from langmood.plans.tables import Tables
from langmood.sources import history, partials

MENTION = "language string, subreddit string, created_utc long, sentiment int"


def _mentions(spark, folder):
    return analyze.explode_mentions(spark, folder).collect()


def _ranking(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r.subreddit, r.language].append(r.sentiment)
    count, total = len(groups), sum(map(len, groups.values()))
    mean = lambda x: Fraction(sum(x), len(x))
    m = mean([s for g in groups.values() for s in g])
    T = W = Fraction(0)
    if count > 1 and total > count:
        W = sum((s - mean(g)) ** 2 for g in groups.values() for s in g) / (total - count)
        B = sum(len(g) * (mean(g) - m) ** 2 for g in groups.values()) / (count - 1)
        T = max(Fraction(0), (B - W) / ((total - Fraction(sum(len(g) ** 2 for g in groups.values()), total)) / (count - 1)))
    adjusted = {k: (len(g) * T * mean(g) + W * m) / (len(g) * T + W) if T else m for k, g in groups.items()}
    out, ranked = {}, defaultdict(list)
    for (subreddit, language), a in adjusted.items():
        ranked[subreddit].append((-round(float(a), 9), language))
    for subreddit, some in ranked.items():
        for rank, (_, language) in enumerate(sorted(some), 1):
            g = groups[subreddit, language]
            out[subreddit, language] = (rank, len(g), pytest.approx(float(mean(g))), pytest.approx(float(adjusted[subreddit, language])))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fair_ranking_equals_recount(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows = analyze.fair_language_ranking(spark, d).collect()
    assert {(r.subreddit, r.language): (r.rank, r.mentions, r.avg_sentiment, r.adjusted_sentiment) for r in rows} == _ranking(_mentions(spark, d))


@pytest.mark.parametrize("rows", [[("a", "x", 0, 1)], [("a", "x", 0, 1), ("b", "x", 0, 3)], [("a", "x", 0, 2), ("a", "x", 0, 2), ("b", "x", 0, 2)], [("a", "x", 0, 1)] * 3 + [("b", "x", 0, 4)] * 2, []])
def test_fair_ranking_of_special_cases(spark, rows):
    mentions = spark.createDataFrame(rows, MENTION)
    found = {(r.subreddit, r.language): (r.rank, r.mentions, r.avg_sentiment, r.adjusted_sentiment) for r in confidence.fair_ranking(mentions).collect()}
    assert found == (_ranking(mentions.collect()) if rows else {})


def test_intervals_agree_with_drawing_single_comments(spark, small):
    """Exact resampling of whole comments, for the groups with at least 100 of them."""
    stored = Tables(spark, small).store()
    rows = Counter(tuple(r) for r in stored.collect())
    groups, keyword, classes = defaultdict(list), stored.columns.index("keywordList"), stored.columns.index("sentiment")
    for row, copies in rows.items():
        values = [int(c) for c in row[classes].split(",") if c]
        sentiment = int(sum(values) / len(row[classes])) if values else 2
        for language, n in Counter(k for k in row[keyword].split(",") if k).items():
            for group in ((language, row[0]), (language, None)):
                groups[group].append((n * copies, sentiment))
    found = {(r.language, r.subreddit): r for r in confidence.sentiment_intervals(stored).collect()}
    assert found.keys() == groups.keys()
    random_numbers, compared = np.random.default_rng(1), 0
    for group, comments in groups.items():
        n, s = np.array(comments).T
        r = found[group]
        assert (r.mentions, r.avg_sentiment) == (n.sum(), pytest.approx((n * s).sum() / n.sum()))
        assert s.min() <= r.low <= r.high <= s.max()
        if len(comments) >= 100:
            drawn = random_numbers.integers(0, len(n), (3000, len(n)))
            low, high = np.quantile((n * s)[drawn].sum(axis=1) / n[drawn].sum(axis=1), [0.025, 0.975])
            assert max(abs(r.low - low), abs(r.high - high)) < 0.15 * (high - low)
            compared += 1
    assert compared > 5
    again = confidence.sentiment_intervals(stored.repartition(7, "author")).collect()
    assert {tuple(r) for r in again} == {tuple(r) for r in found.values()}


def test_cuts_equal_trying_all(spark):
    rnd = random.Random(2)
    for _ in range(60):
        months = [[rnd.choice([0, 2, 2, 4]) for _ in range(rnd.randrange(1, 4))] for _ in range(rnd.randrange(1, 8))]
        values = [v for m in months for v in m]
        spread = lambda some: sum((v - Fraction(sum(some), len(some))) ** 2 for v in some)
        variance = spread(values) / len(values)

        def cost(cuts):
            edges = [0, *cuts, len(months)]
            return sum(spread([v for m in months[a:b] for v in m]) for a, b in zip(edges, edges[1:])) / variance + cut_cost * len(cuts)

        cut_cost = rnd.choice([1, 2, Fraction(1, 2)])
        ways = [list(c) for n in range(len(months)) for c in itertools.combinations(range(1, len(months)), n)]
        expected = min(ways, key=lambda c: (cost(c), len(c), c)) if variance else []
        assert phases.best_cuts([len(m) for m in months], [sum(m) for m in months], [sum(v * v for v in m) for m in months], cut_cost) == expected


def test_planted_turn_is_found_and_flat_series_stay_whole(spark):
    second = lambda month: int(dt.datetime(2009 + month // 12, month % 12 + 1, 3, tzinfo=dt.timezone.utc).timestamp())
    rows = [("turned", "x", second(m), (1 if m < 9 else 3) + i % 2) for m in range(18) for i in range(10)]
    rows += [("flat", "x", second(m), i % 3) for m in range(18) if m != 4 for i in range(9)] + [("same", "x", second(0), 2)] * 5
    found = phases.sentiment_phases(spark.createDataFrame(rows, MENTION)).collect()
    assert {tuple(r) for r in found} == {
        ("turned", 1, "2009-01", "2009-09", 90, 1.5, None), ("turned", 2, "2009-10", "2010-06", 90, 3.5, 2.0),
        ("flat", 1, "2009-01", "2010-06", 153, 1.0, None), ("same", 1, "2009-01", "2009-01", 5, 2.0, None),
    }


def test_phases_add_up_to_all_mentions(spark, small):
    total = Counter()
    for r in analyze.opinion_turning_points(spark, small).collect():
        total[r.language] += r.mentions
    assert total == {r.language: r.mentions for r in analyze.language_mention_counts(spark, small).collect()}


def test_statistics_grow_by_table(spark, small, workdir):
    stored = Tables(spark, small).store()
    tables = [r[0] for r in stored.select("table_name").distinct().collect()]
    of = lambda table: stored.where(F.col("table_name") == table)
    for table in [*reversed(tables), tables[0]]:  # the last one a second time
        partials.add_table(of(table), workdir, table)
    found = {(r.language, r.time): r for r in partials.merged_stats(spark, workdir).collect()}
    months, authors = Counter(), defaultdict(set)
    for r in analyze.explode_mentions(spark, small).collect():
        month = dt.datetime.fromtimestamp(r.created_utc, dt.timezone.utc).strftime("%Y-%m")
        for key in ((r.language, month), (r.language, None)):
            months[key] += 1
            authors[key] |= {r.author} - {"[deleted]"}
    assert {key: r.mentions for key, r in found.items()} == months
    for key, names in authors.items():
        assert abs(found[key].authors_estimate - len(names)) <= max(2, 0.05 * len(names))
    means = {r.language: (r.avg_score, r.avg_gilded, r.avg_sentiment) for r in analyze.language_stats(spark, small).collect()}
    assert {k[0]: pytest.approx((r.avg_score, r.avg_gilded, r.avg_sentiment)) for k, r in found.items() if k[1] is None} == means

    partials.add_table(of(tables[0]).limit(0), workdir, tables[0])  # replaced by nothing
    left = partials.merged_stats(spark, workdir).where("time IS NULL").agg(F.sum("mentions")).first()[0]
    only = partials.merged_stats(spark, workdir, tables[1:]).where("time IS NULL").agg(F.sum("mentions")).first()[0]
    assert left == only < sum(n for (_, time), n in months.items() if time is None)


def _versions(raw):
    by_id = defaultdict(dict)
    for r in raw.collect():
        by_id[r.comment_id][r.ingested_at] = r
    out = set()
    for comment, found in by_id.items():
        times = sorted(found)
        for version, (start, end) in enumerate(zip(times, [*times[1:], None]), 1):
            r = found[start]
            out.add((comment, version, r.source_table, r.subreddit, r.author, r.created_utc, r.score, r.gilded, r.body, start, end))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_does_not_depend_on_batches(spark, data_root, workdir, folder):
    raw = Tables(spark, f"{data_root}/{folder}").raw_comments()
    expected = _versions(raw)
    part = F.pmod(F.xxhash64("comment_id", "ingested_at"), F.lit(3))
    for number in (2, 0, 2, 1):
        history.merge_versions(raw.where(part == number), workdir, buckets=4)
    assert {tuple(r) for r in history.read_versions(spark, workdir).collect()} == expected
    moment = sorted(row[9] for row in expected)[len(expected) // 2]
    then = history.read_versions(spark, workdir, moment).collect()
    assert {tuple(r) for r in then} == {row for row in expected if row[9] <= moment and (row[10] is None or moment < row[10])}
    assert len({r.comment_id for r in then}) == len(then)
    assert {tuple(r) for r in raw_text.comment_history(spark, f"{data_root}/{folder}").collect()} == expected


def test_a_merge_leaves_other_buckets_untouched(spark, tiny, workdir):
    raw = Tables(spark, tiny).raw_comments()
    files = lambda: set(history.read_versions(spark, workdir).inputFiles())
    history.merge_versions(raw, workdir, buckets=16)
    before = files()
    few = raw.where(F.col("comment_id") == raw.first().comment_id)
    assert len(history.merge_versions(few, workdir)) == 1
    assert len(before - files()) == 1
    assert history.merge_versions(raw.limit(0), workdir) == []
