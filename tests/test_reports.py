"""Stored comments to mentions and reports, on small hand-made stores."""

import pytest
from pyspark.sql import functions as F

from langmood.operators import mentions, reports, stats, trends
from langmood.schemas import STORED_WITH_TABLE_SCHEMA

STORED = [
    ("scala", "a", 1262303999, 10, 1, "scala,scala,java", "4", "t"),
    ("scala", "b", 1262304000, -2, 0, "scala", "2,2", "t"),
    ("java", "c", 1262304000, 3, 0, "c++,scala", "1,1", "t"),
    ("cpp", "d", 1264982400, 5, 2, "java", "", "t"),
]


@pytest.fixture()
def store(spark):
    return spark.createDataFrame(STORED, STORED_WITH_TABLE_SCHEMA)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize(
    "text,legacy,mean",
    [("", 2, 2.0), ("0", 0, 0.0), ("3", 3, 3.0), ("1,1", 0, 1.0), ("2,2", 1, 2.0), ("3,4", 2, 3.5), ("4,4,4", 2, 4.0)],
)
def test_comment_sentiment(spark, text, legacy, mean):
    df = spark.createDataFrame([("s", "a", 0, 0, 0, "java", text, "t")], STORED_WITH_TABLE_SCHEMA)
    r = mentions.comment_sentiment(df).first()
    assert r["legacy_sentiment"] == legacy
    assert r["mean_sentiment"] == pytest.approx(mean)


def test_pair_stats(store):
    pairs = stats.language_subreddit_stats(mentions.explode_mentions(store))
    got = rows(pairs, "language", "subreddit", "avg_score", "avg_gilded", "avg_sentiment", "mentions")
    assert got == [
        ("c++", "java", 3.0, 0.0, 0.0, 1),
        ("java", "cpp", 5.0, 2.0, 2.0, 1),
        ("java", "scala", 10.0, 1.0, 4.0, 1),
        ("scala", "java", 3.0, 0.0, 0.0, 1),
        ("scala", "scala", 6.0, pytest.approx(2 / 3), 3.0, 3),
    ]


def test_mention_count_law(store):
    m = mentions.explode_mentions(store)
    expected = sum(len(k.split(",")) if k else 0 for _, _, _, _, _, k, _, _ in STORED)
    assert m.count() == expected


def test_rankings_and_views(store):
    m = mentions.explode_mentions(store)
    ranked = reports.languages_by_sentiment(stats.language_stats(m)).collect()
    assert [(r.position, r.language) for r in ranked] == [(1, "java"), (2, "scala"), (3, "c++")]
    assert ranked[1].avg_sentiment == pytest.approx(2.25)
    pairs = stats.language_subreddit_stats(m)
    across = reports.language_across_subreddits(pairs, "scala").collect()
    assert [(r.position, r.subreddit, r.sentiment) for r in across] == [(1, "java", 0.0), (2, "scala", 3.0)]
    view = reports.subreddit_view_of_languages(pairs, "scala").collect()
    assert [(r.position, r.language, r.sentiment) for r in view] == [(1, "scala", 3.0), (2, "java", 4.0)]
    cross = stats.cross_community_pairs(pairs)
    assert rows(cross, "language", "subreddit") == [("c++", "java"), ("java", "cpp")]
    assert stats.extreme_per_subreddit(pairs, highest=False).count() == 0


def test_monthly_cohort_in_utc_and_other_zone(spark, store):
    m = mentions.explode_mentions(store)
    got = rows(trends.monthly_sentiment(m, ["scala"]), "language", "time", "sentiment")
    assert got == [("scala", "2009-12", 4.0), ("scala", "2010-01", 0.5)]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        again = rows(trends.monthly_sentiment(m, ["scala"]), "language", "time", "sentiment")
        ny = rows(trends.monthly_sentiment(m, ["scala"], zone="America/New_York"), "language", "time", "sentiment")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert again == got
    # all four scala mentions (4, 4, 1, 0) fall in December in New York
    assert ny == [("scala", "2009-12", 2.25)]


def test_threshold_and_ties(spark):
    pairs = spark.createDataFrame(
        [
            ("php", "s", 0.0, 0.0, 0.0, 39),
            ("java", "s", 0.0, 0.0, 1.0, 40),
            ("perl", "s", 0.0, 0.0, 1.0, 41),
            ("go", "s", 0.0, 0.0, 3.0, 40),
            ("rust", "s", 0.0, 0.0, 3.0, 50),
            ("ada", "s", 0.0, 0.0, 4.0, 39),
            ("lua", "t", 0.0, 0.0, 2.0, 40),
        ],
        "language string, subreddit string, avg_score double, avg_gilded double, avg_sentiment double, mentions bigint",
    )
    hated = stats.extreme_per_subreddit(pairs, highest=False).collect()
    loved = stats.extreme_per_subreddit(pairs, highest=True).collect()
    assert [(r.subreddit, r.language) for r in hated] == [("s", "java"), ("t", "lua")]
    assert [(r.subreddit, r.language) for r in loved] == [("s", "go"), ("t", "lua")]
    assert stats.filter_min_support(pairs).count() == 5


def test_cohort_labels_and_trend_positions(store):
    m = mentions.explode_mentions(store)
    cm = trends.cohort_monthly_sentiment(m, {"new": ("scala",), "std": ("java", "c++")})
    series = reports.trend_series(cm).orderBy("chart", "series", "position").collect()
    assert [(r.chart, r.series, r.position, r.time) for r in series] == [
        ("new_languages", "scala", 1, "2009-12"),
        ("new_languages", "scala", 2, "2010-01"),
        ("std_languages", "c++", 1, "2010-01"),
        ("std_languages", "java", 1, "2009-12"),
        ("std_languages", "java", 2, "2010-02"),
    ]


def test_comention_components(spark):
    from langmood.operators.graph import connected_components

    nodes = spark.createDataFrame([(n,) for n in "abcdef"], "node string")
    edges = spark.createDataFrame([("b", "c"), ("c", "d"), ("e", "f")], "src string, dst string")
    got = rows(connected_components(nodes, edges), "node", "component", "component_size")
    assert got == [("a", "a", 1), ("b", "b", 3), ("c", "b", 3), ("d", "b", 3), ("e", "e", 2), ("f", "e", 2)]


def test_co_mentions_count_distinct_pairs(spark):
    df = spark.createDataFrame(
        [("s", "a", 0, 0, 0, "java,scala,java", "4", "t"), ("s", "a", 0, 0, 0, "scala,java", "2,2", "t")],
        STORED_WITH_TABLE_SCHEMA,
    )
    got = rows(stats.co_mentioned_languages(df), "language_a", "language_b", "comments", "avg_sentiment")
    assert got == [("java", "scala", 2, 2.5)]


def test_repartitioning_changes_nothing(store):
    a = rows(stats.language_subreddit_stats(mentions.explode_mentions(store)), "language", "subreddit", "mentions")
    b = rows(
        stats.language_subreddit_stats(mentions.explode_mentions(store.repartition(7))),
        "language", "subreddit", "mentions",
    )
    assert a == b


def test_no_python_in_default_paths(store):
    plan = stats.language_subreddit_stats(mentions.explode_mentions(store))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
