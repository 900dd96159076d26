"""Laws that must hold for any stored rows, checked on generated stores."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from langmood.functions.lists import decode_ints, decode_strings, encode_list
from langmood.operators import mentions, stats
from langmood.schemas import STORED_WITH_TABLE_SCHEMA

LANGS = ["c", "c++", "go", "java", "rust", "scala"]
SUBS = ["cpp", "golang", "java", "programming", "scala"]

stored_row = st.tuples(
    st.sampled_from(SUBS),
    st.sampled_from(["a", "b", "[deleted]"]),
    st.integers(1230768000, 1293839999),
    st.integers(-50, 500),
    st.integers(0, 3),
    st.lists(st.sampled_from(LANGS), min_size=0, max_size=5),
    st.lists(st.integers(0, 4), min_size=0, max_size=6),
)


def to_store(spark, rows):
    data = [(s, a, t, sc, g, ",".join(k), ",".join(map(str, c)), "t") for s, a, t, sc, g, k, c in rows]
    return spark.createDataFrame(data, STORED_WITH_TABLE_SCHEMA)


@settings(max_examples=15, deadline=None)
@given(st.lists(stored_row, min_size=1, max_size=30))
def test_decode_then_encode_restores_texts(spark, rows):
    df = to_store(spark, rows)
    out = df.select(
        "keywordList",
        "sentiment",
        encode_list(decode_strings("keywordList")).alias("k2"),
        encode_list(decode_ints("sentiment")).alias("s2"),
    ).collect()
    assert all(r.keywordList == r.k2 and r.sentiment == r.s2 for r in out)


@settings(max_examples=15, deadline=None)
@given(st.lists(stored_row, min_size=1, max_size=30))
def test_mentions_equal_keyword_elements(spark, rows):
    m = mentions.explode_mentions(to_store(spark, rows))
    assert m.count() == sum(len(k) for *_, k, _ in rows)


@settings(max_examples=10, deadline=None)
@given(st.lists(stored_row, min_size=1, max_size=40))
def test_language_stats_is_pair_stats_reweighted(spark, rows):
    m = mentions.explode_mentions(to_store(spark, rows))
    lang = {r.language: r.avg_sentiment for r in stats.language_stats(m).collect()}
    pairs = stats.language_subreddit_stats(m)
    reweighted = pairs.groupBy("language").agg(
        (F.sum(F.col("avg_sentiment") * F.col("mentions")) / F.sum("mentions")).alias("s")
    )
    for r in reweighted.collect():
        assert math.isclose(r.s, lang[r.language], rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=10, deadline=None)
@given(st.lists(stored_row, min_size=1, max_size=60), st.integers(1, 4))
def test_most_loved_never_below_most_hated(spark, rows, threshold):
    pairs = stats.language_subreddit_stats(mentions.explode_mentions(to_store(spark, rows)))
    hated = {r.subreddit: r.avg_sentiment for r in stats.extreme_per_subreddit(pairs, False, threshold).collect()}
    loved = {r.subreddit: r.avg_sentiment for r in stats.extreme_per_subreddit(pairs, True, threshold).collect()}
    assert hated.keys() == loved.keys()
    assert all(loved[s] >= hated[s] for s in hated)
