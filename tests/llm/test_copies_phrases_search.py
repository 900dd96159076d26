"""Exact copies, phrases and lexical search against brute force on small made-up texts with odd rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from langmood.llm import exact_dedup, lexical_search

SCHEMA = "doc_id long, text string, lang string, hash string, `key` long, rank int, n int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts():
    """Invented texts: copies that differ in white space, phrases, empty, odd and very long ones."""
    rnd = random.Random(11)
    vocabulary = ["red", "Fox", "über", "lake", "x1", "É", "no-go", "a_b", "moon", "sun"]
    texts = [None, "", " ", "\t\n", "one", " one", "one ", "ONE", "...", "a b", "a b", "a\x0bb", "a\x1cb"]
    for _ in range(25):
        words = rnd.choices(vocabulary, k=rnd.randrange(5, 40))
        texts += [" ".join(words), "\n ".join(words), "New York city, ".join(words[:4]) + " new  york\tcity!"]
    return [*texts, " ".join(rnd.choices(vocabulary, k=60_000)), *["the same old copy"] * 60]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 997, text, [None, "en", "de"][i % 3], "x", 1, 2, 3) for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _copies(rows):
    texts = {i: re.sub("[\x20\x09-\x0d]+", " ", text or "") for i, text in rows}
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return {(i, min(groups[t]), len(groups[t]), i == min(groups[t]), sha(t)) for i, t in texts.items()}


def test_copies_equal_grouping_by_text(docs, no_docs):
    expected = _copies([(r.doc_id, r.text) for r in docs.collect()])
    marked = exact_dedup.mark_copies(docs)
    assert {tuple(r) for r in marked.collect()} == expected
    assert exact_dedup.mark_copies(no_docs).collect() == []
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {row[0] for row in expected if row[3]}


def test_colliding_hashes_do_not_merge_texts(docs):
    expected = _copies([(r.doc_id, r.text) for r in docs.collect()])
    weak = exact_dedup.mark_copies(docs, content_hash=lambda text: F.length(text) % 3)
    assert {tuple(r) for r in weak.collect()} == expected


def test_copies_without_ids(spark):
    rows = [(None, "a"), (None, "a"), (5, "b"), (None, "b"), (7, "c"), (7, "c")]
    marked = exact_dedup.mark_copies(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "keep_id", "group_size", "kept")
    assert Counter(map(tuple, marked.collect())) == Counter([(None, None, 2, True)] * 2 + [(5, 5, 2, True), (None, 5, 2, False)] + [(7, 7, 2, True)] * 2)


def _phrases(rows, min_count, top):
    count, total = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                count.update((lang or "und", tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    found = {key: a for key, a in count.items() if a >= min_count and len(key[1]) > 1}
    ranked = defaultdict(list)
    for (lang, phrase), a in found.items():
        inside = lambda longer: any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
        if any(other == lang and len(longer) > len(phrase) and b >= a and inside(longer) for (other, longer), b in found.items()):
            continue
        cuts = [(count[lang, phrase[:k]], count[lang, phrase[k:]], k) for k in range(1, len(phrase))]
        score, _, left, right = min((1000 * a * total[lang] // (left * right), k, left, right) for left, right, k in cuts)
        ranked[lang].append((-score, -a, " ".join(phrase).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, rows in ranked.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)
    }


def _hits(docs, items, top):
    terms = lambda text: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
    counts = {i: Counter(terms(text)) for i, text in docs}
    counts = {i: c for i, c in counts.items() if c}
    documents, words = len(counts), sum(c.total() for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 100 - 50 + 50 * c.total() * documents // words
            weight = lambda t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
            scores.append((-sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c), i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0])[:top], 1)}
    return out


@pytest.mark.parametrize("block_bytes", [10_000, 60])
def test_search_equals_scoring_all(spark, docs, no_docs, block_bytes):
    items = [(1, "red fox, über moon"), (2, None), (3, ""), (4, "nothing known here"), (5, "New York: no go"), (6, "É x1 x1 LAKE"), (7, "the same old copy"), (7, "the same old copy"), (8, "one")]
    table = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for top in (3, 50):
        found = lexical_search.search(docs, table, top, block_bytes).collect()
        assert len(found) == len(set(found)) and {tuple(r) for r in found} == _hits(rows, set(items), top)
    assert lexical_search.search(no_docs, table).collect() == []
    assert lexical_search.search(docs, table.limit(0)).collect() == []


def test_search_prunes_small_buckets_without_losing_hits(spark):
    """Many documents of different lengths in many small batches, with ties and a null id."""
    rnd = random.Random(3)
    vocabulary = [f"w{i}" for i in range(200)]
    weights = [1 / (i + 1) for i in range(200)]
    rows = [(i, " ".join(rnd.choices(vocabulary, weights, k=rnd.choice([3, 10, 80])))) for i in range(1500)]
    items = [(i, " ".join(rnd.choices(vocabulary, weights, k=12))) for i in range(20)]
    docs, table = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        assert {tuple(r) for r in lexical_search.search(docs, table, 5).collect()} == _hits(rows, items, 5)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    none = lexical_search.search(spark.createDataFrame([(None, "w1 w2"), (4, "w1 w2"), (9, "other")], "doc_id long, text string"), table.limit(20), 50)
    assert all((r.rank, r.doc_id) in {(1, 4), (2, None)} for r in none.collect())
