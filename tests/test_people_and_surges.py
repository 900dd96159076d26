"""Retention, adjusted sentiment and surge alerts against plain recomputation."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from plain_text import importable, tokens

from langmood.operators import adjustment, authors
from langmood.plans import analyze, streams
from langmood.plans.tables import Tables
from langmood.schemas import RAW_COMMENT_SCHEMA
from langmood.streaming import surges
from langmood.vocabulary import Vocabulary

MENTION = "language string, subreddit string, author string, created_utc long, sentiment int"
UTC = dt.timezone.utc


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retention_equals_recount(spark, data_root, folder):
    months = defaultdict(set)
    for r in analyze.explode_mentions(spark, f"{data_root}/{folder}").collect():
        if r.author != "[deleted]":
            at = dt.datetime.fromtimestamp(r.created_utc, UTC)
            months[r.language, r.author].add(at.year * 12 + at.month - 1)
    joined, active = Counter(), Counter()
    for (language, _), some in months.items():
        first = min(some)
        joined[language, first] += 1
        active.update((language, first, m - first) for m in some)
    expected = {(la, f"{f // 12:04d}-{f % 12 + 1:02d}", k, joined[la, f], n, n / joined[la, f]) for (la, f, k), n in active.items()}
    rows = analyze.language_retention(spark, f"{data_root}/{folder}").collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_retention_over_a_year_end(spark):
    second = lambda *day: int(dt.datetime(*day, tzinfo=UTC).timestamp())
    rows = [("go", "x", who, second(*day), 2) for who, day in [("a", (2009, 12, 31)), ("a", (2010, 2, 1)), ("a", (2010, 2, 2)), ("b", (2009, 12, 1)), ("A", (2010, 1, 1)), ("[deleted]", (2009, 1, 1))]]
    found = authors.language_retention(spark.createDataFrame(rows, MENTION)).collect()
    assert {tuple(r) for r in found} == {("go", "2009-12", 0, 2, 2, 1.0), ("go", "2009-12", 2, 2, 1, 0.5), ("go", "2010-01", 0, 1, 1, 1.0)}


def _adjusted(rows):
    """All effects, the authors' too, from one system of equations."""
    effects = sorted({("l", r.language) for r in rows} | {("s", r.subreddit) for r in rows} | {("a", r.author) for r in rows if r.author != "[deleted]"})
    at = {e: k for k, e in enumerate(effects)}
    values = np.array([r.sentiment for r in rows], float)
    left, right, share = np.eye(len(effects)), np.zeros(len(effects)), np.zeros(len(effects))
    for r, y in zip(rows, values - values.mean()):
        own = [at[e] for e in (("l", r.language), ("s", r.subreddit), ("a", r.author)) if e in at]
        left[np.ix_(own, own)] += 1
        right[own] += y
        share[own[1:]] += 1 / len(rows)
    solved = np.linalg.solve(left, right)
    of = defaultdict(list)
    for r in rows:
        of[r.language].append(r.sentiment)
    return {la: (len(v), pytest.approx(np.mean(v)), pytest.approx(values.mean() + solved[at["l", la]] + share @ solved, rel=1e-9)) for la, v in of.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_adjusted_sentiment_equals_the_full_solution(spark, data_root, folder):
    rows = analyze.explode_mentions(spark, f"{data_root}/{folder}").collect()
    found = analyze.adjusted_language_sentiment(spark, f"{data_root}/{folder}").collect()
    assert {r.language: (r.mentions, r.avg_sentiment, r.adjusted_sentiment) for r in found} == _adjusted(rows)


def test_adjustment_undoes_a_harsh_community(spark):
    # both languages are rated alike by the same community, but one is mostly discussed in the harsh one
    rows = [(la, place, f"{place}{i % 50}", 0, score) for la, place, score, n in [("a", "harsh", 1, 400), ("a", "kind", 3, 100), ("b", "harsh", 1, 100), ("b", "kind", 3, 400)] for i in range(n)]
    mentions = spark.createDataFrame(rows, MENTION)
    a, b = sorted(adjustment.adjusted_sentiment(mentions).collect())
    assert (a.avg_sentiment, b.avg_sentiment) == (pytest.approx(1.4), pytest.approx(2.6))
    assert abs(a.adjusted_sentiment - b.adjusted_sentiment) < 0.05
    assert adjustment.adjusted_sentiment(mentions.limit(0)).collect() == []


def _surges(comments):
    """Alerts for (language, day) of comments, day by day."""
    daily = Counter(comments)
    first = {}
    for language, day in daily:
        first[language] = min(day, first.get(language, day))
    out = set()
    for (language, day), n in daily.items():
        expected = sum(daily[language, day - dt.timedelta(k)] for k in range(1, 29)) / 28
        if n >= 5 and n > expected + 3 * expected**0.5 and (day - first[language]).days >= 28:
            out.add((language, day, n, expected))
    return out


def test_surges_of_all_comments_equal_recount(spark, small):
    tables = Tables(spark, small)
    first = {}
    for r in tables.raw_comments().collect():
        if r.comment_id not in first or r.ingested_at < first[r.comment_id].ingested_at:
            first[r.comment_id] = r
    comments = []
    for r in first.values():
        if importable(r, tables.vocabulary.communities):
            created = dt.datetime.fromtimestamp(int(r.created_utc), UTC)
            if r.ingested_at.replace(tzinfo=UTC) - created <= dt.timedelta(days=3):
                comments += [(word, created.date()) for word in set(tokens(r.body)) & set(tables.vocabulary.terms)]
    expected = _surges(comments)
    assert expected and {tuple(r) for r in streams.streaming_mention_surges(spark, small).collect()} == expected


def test_alerts_are_raised_once_and_survive_stops(spark, workdir):
    vocab = Vocabulary(lexicon={})
    start = dt.datetime(2010, 1, 1, 12)
    rows, number = [], 0
    # made-up comments: one a day, and on two days a surge, of which the second is only complete with what arrives two days later
    for day in range(50):
        for k in range({35: 9, 44: 7}.get(day, 1)):
            number += 1
            created = start + dt.timedelta(days=day)
            arrived = created + dt.timedelta(days=2 if day == 44 and k > 3 else 0, minutes=k)
            rows.append((number, "a.2010", "scala", "u", str(int(created.replace(tzinfo=UTC).timestamp())), "1", "0", "Scala, scala!", arrived))
    alerts = lambda: sorted((r.language, str(r.day), r.comments) for r in surges.read_alerts(spark, f"{workdir}/work").collect())
    assert alerts() == []
    seen, ends = [], [start + dt.timedelta(days=d) for d in (38, 39.5, 45, 60)]
    for number, (begin, end) in enumerate(zip([dt.datetime.min, *ends], ends)):
        some = [r for r in rows if begin < r[8] <= end]
        spark.createDataFrame(some, RAW_COMMENT_SCHEMA).coalesce(1).write.parquet(f"{workdir}/in/part{number}")
        for _ in range(2):  # the second run finds nothing new
            surges.raise_alerts(spark, f"{workdir}/in/*", vocab, f"{workdir}/work")
        seen.append(alerts())
    first, second = ("scala", "2010-02-05", 9), ("scala", "2010-02-14", 7)
    assert seen == [[], [first], [first], [first, second]]


def test_surge_limits(spark):
    day = lambda k: dt.date(2010, 1, 1) + dt.timedelta(k)
    # 28 comments in 28 days: one is expected, so four are no surge and five are
    steady = [("even", day(k), 1) for k in range(28)]
    rows = [*steady, ("even", day(28), 5), *[("four", d, n) for _, d, n in steady], ("four", day(28), 4), ("young", day(1), 1), ("young", day(28), 50), ("back", day(0), 1), ("back", day(29), 5)]
    daily = spark.createDataFrame(rows, "language string, day date, comments long")
    found = lambda **limits: {(r.language, r.expected) for r in surges.mention_surges(daily, **limits).collect()}
    assert found() == {("even", 1.0), ("back", 0.0)}
    assert found(min_comments=4) == {("even", 1.0), ("back", 0.0)}
    assert found(min_comments=4, deviations=2) == {("even", 1.0), ("four", 1.0), ("back", 0.0)}
