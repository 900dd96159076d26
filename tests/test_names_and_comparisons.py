"""Name tracking, name tagging, head-to-head and distinctive words against plain Python."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from langmood.operators import comparisons, names
from langmood.plans import names as name_jobs
from langmood.plans import raw_text
from langmood.plans.tables import Tables
from langmood.sources.store import scan_stored
from langmood.vocabulary import Vocabulary
from plain_text import importable, legacy_sentiment, sentence_class, sentence_tokens, tokens


def _latest(raw):
    latest = {}
    for row in raw.collect():
        if row.comment_id not in latest or row.ingested_at > latest[row.comment_id].ingested_at:
            latest[row.comment_id] = row
    return latest.values()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tracked_names_equal_recount(spark, data_root, workdir, folder):
    d = f"{data_root}/{folder}"
    t = Tables(spark, d)
    listed = defaultdict(set)
    for r in t.read("tracked_names").collect():
        listed[r.name].add(r.kind)
    found, stored_rows = defaultdict(list), 0
    for row in t.read("name_comments").collect():
        if importable(row, t.vocabulary.communities):
            sentences = sentence_tokens(row.body)
            named = Counter(w for s in sentences for w in s if w in listed)
            stored_rows += bool(named)
            sentiment = legacy_sentiment([sentence_class(s, t.vocabulary.lexicon) for s in sentences])
            for name, n in named.items():
                found[name].append((n, sentiment))
    rows = name_jobs.track_names(spark, d, f"{workdir}/store").collect()
    assert {r.name: (r.mentions, r.comments, pytest.approx(r.avg_sentiment)) for r in rows} == {
        name: (sum(n for n, _ in some), len(some), sum(n * s for n, s in some) / sum(n for n, _ in some)) for name, some in found.items()
    }
    assert len(rows) == len(found) > 0 and all(r.kind in listed[r.name] for r in rows)
    assert scan_stored(spark, f"{workdir}/store").count() == stored_rows


def test_filter_passes_every_name_and_few_others(spark):
    listed = spark.range(20_000).select(F.format_string("name%d", "id").alias("name"))
    words = spark.range(40_000).select(F.format_string("name%d", "id").alias("word"), "id")
    passed = {r.id for r in words.where(names.may_be_listed(F.col("word"), listed, 20_000)).select("id").collect()}
    assert passed >= set(range(20_000)) and len(passed) < 21_000


def test_frequent_names_are_joined_within_tasks(spark):
    words = ["often"] * 5000 + ["the"] * 5000 + [f"w{i}" for i in range(3000)]
    listed = spark.createDataFrame([("often",), ("w1",), ("w2999",), ("absent",)], "name string")
    found = names.join_names(spark.createDataFrame([(w,) for w in words], "name string"), listed)
    assert Counter(r.name for r in found.collect()) == {"often": 5000, "w1": 1, "w2999": 1}


def _tags(body, listed):
    words, at, out = tokens(body), 0, []
    while at < len(words):
        n = next((n for n in range(len(words) - at, 0, -1) if tuple(words[at : at + n]) in listed), 0)
        if n:
            out.append((at, n, *listed[tuple(words[at : at + n])]))
        at += n or 1
    return out


def _tags_of_table(comments, entries):
    listed = {}
    for name, kind in sorted(entries, key=lambda e: (e[0], e[1] or "")):
        if tokens(name):
            listed.setdefault(tuple(tokens(name)), (name, kind))
    bodies = {(r.comment_id, r.ingested_at): r.body for r in comments.collect() if r.body is not None}
    return {(*key, *tag) for key, body in bodies.items() for tag in _tags(body, listed)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tagged_names_equal_plain_search(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    t = Tables(spark, d)
    entries = {(r.name, r.kind) for r in t.read("tracked_names").collect()}
    rows = name_jobs.tag_names_in_comments(spark, d).collect()
    assert {tuple(r) for r in rows} == _tags_of_table(t.read("name_comments"), entries)
    assert len(rows) == len({tuple(r) for r in rows}) > 0


def test_longest_name_wins_and_matches_do_not_overlap(spark):
    bodies = ["New  York\ncity new york City of", "york city of york", "visual basic, Visual", "new new york", "", None, "of of of"]
    comments = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "comment_id long, body string").withColumn("ingested_at", F.timestamp_seconds(F.lit(1)))
    entries = [("new york", "a"), ("New York", "b"), ("york city of", None), ("visual basic", "c"), ("of of", "d"), ("  ", "e"), ("city of york today", "f")]
    found = names.tag_names(comments, spark.createDataFrame(entries, "name string, kind string"))
    assert {tuple(r) for r in found.collect()} == _tags_of_table(comments, entries)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_head_to_head_equals_recount(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    t = Tables(spark, d)
    expected = defaultdict(Counter)
    for row in _latest(t.raw_comments()):
        if importable(row, t.vocabulary.communities):
            classes = defaultdict(list)
            for words in sentence_tokens(row.body):
                for language in set(words) & set(t.vocabulary.terms):
                    classes[language].append(sentence_class(words, t.vocabulary.lexicon))
            for a in classes:
                for b in classes:
                    if a < b:
                        rating = {x: Fraction(sum(classes[x]), len(classes[x])) for x in (a, b)}
                        expected[a, b]["a" if rating[a] > rating[b] else "b" if rating[a] < rating[b] else "tie"] += 1
    rows = raw_text.language_head_to_head(spark, d).collect()
    assert {tuple(r) for r in rows} == {(*pair, c.total(), c["a"], c["b"], c["tie"]) for pair, c in expected.items()}
    assert rows


def _distinctive(rows, terms, communities, least, top):
    pairs, words, languages, total = Counter(), Counter(), Counter(), 0
    for row in rows:
        found = set(tokens(row.body)) if importable(row, communities) else set()
        named = found & set(terms)
        if named:
            letters = {w for w in found if w.isalpha() and w not in terms}
            total += 1
            languages.update(named)
            words.update(letters)
            pairs.update((language, w) for language in named for w in letters)
    ranked = defaultdict(list)
    for (language, word), n in pairs.items():
        if n >= least:
            ranked[language].append((-Fraction(n * total, languages[language] * words[word]), word, n, words[word]))
    return [
        (language, rank, word, n, all_of_word, pytest.approx(float(-lift)))
        for language, some in ranked.items()
        for rank, (lift, word, n, all_of_word) in enumerate(sorted(some)[:top], 1)
    ]


@pytest.mark.parametrize("least,top", [(40, 20), (2, 7)])
def test_distinctive_words_equal_recount(spark, small, least, top):
    """With two comments as the least, most lifts are tied."""
    t = Tables(spark, small)
    expected = _distinctive(_latest(t.raw_comments()), t.vocabulary.terms, t.vocabulary.communities, least, top)
    rows = [tuple(r) for r in raw_text.distinctive_words_per_language(spark, small, least, top).collect()]
    assert sorted(rows) == sorted(expected, key=lambda r: r[:2]) and rows


def test_terms_of_a_long_list_stay_a_table(spark, tiny):
    t = Tables(spark, tiny)
    table = spark.createDataFrame([(term,) for term in t.vocabulary.terms], "term string")
    long_list = Vocabulary(table, t.vocabulary.communities, lexicon=t.vocabulary.lexicon)
    latest = t.raw_comments().dropDuplicates(["comment_id"])
    for job in (comparisons.head_to_head, lambda c, v: comparisons.distinctive_words(c, v, 5)):
        assert {tuple(r) for r in job(latest, long_list).collect()} == {tuple(r) for r in job(latest, t.vocabulary).collect()}
