"""Tokens, keywords, sentences and sentence classes on hand-written bodies."""

import pytest
from pyspark.sql import functions as F

from langmood.functions.sentiment import class_of_tokens, sentence_classes
from langmood.functions.text import extract_keywords, split_sentences, tokenize
from langmood.vocabulary import DEFAULT_LANGUAGES

# small lexicon used by the expected classes below
LEXICON = {
    "best": 2, "great": 2, "love": 2,
    "fast": 1, "good": 1, "like": 1,
    "bad": -1, "slow": -1, "ugly": -1,
    "hate": -2, "terrible": -2, "worst": -2,
}

CASES = [
    ("I love Scala!", ["scala"], [4]),
    ("I hate Java, Java is slow. Why use C++?", ["java", "java", "c++"], [0, 2]),
    ("C# and Objective-C are not bad.", ["c#", "objective-c"], [3]),
    ("Visual Basic is great.", [], [4]),
    ("Node.js is java-based.", [], [2]),
    ("Python's GIL isn't good.", ["python"], [1]),
    ("Let's go home.", ["go"], [2]),
    ("JS or JavaScript?", ["js", "javascript"], [2]),
    ("C/C++", ["c", "c++"], [2]),
    ("", [], []),
    ("Rust is " + "very " * 66 + "good.", ["rust"], [3]),
    ("Rust is " + "very " * 67 + "good.", ["rust"], [2]),
]


def _eval(spark, bodies, col):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    return [r[0] for r in df.orderBy("i").select(col).collect()]


def test_keywords_and_classes(spark):
    bodies = [b for b, _, _ in CASES]
    kws = _eval(spark, bodies, extract_keywords("body", DEFAULT_LANGUAGES))
    classes = _eval(spark, bodies, sentence_classes("body", LEXICON))
    for (body, want_kw, want_cls), got_kw, got_cls in zip(CASES, kws, classes):
        assert got_kw == want_kw, body
        assert got_cls == want_cls, body


def test_tokenizer_example(spark):
    got = _eval(spark, ["I hate Java, C++ and C#!"], tokenize("body"))[0]
    assert got == ["i", "hate", "java", ",", "c++", "and", "c#", "!"]


def test_tokenizer_keeps_punctuation_and_nbsp(spark):
    got = _eval(spark, ["a b -- f# x.y_z"], tokenize("body"))[0]
    assert got == ["a", " ", "b", "-", "-", "f#", "x.y_z"]


def test_tokenizer_survives_long_hyphen_runs(spark):
    body = "a-" * 50_000 + "a"
    got = _eval(spark, [body], F.size(tokenize("body")))[0]
    assert got == 1


@pytest.mark.parametrize(
    "body,expected",
    [
        ("One. Two!  Three?\nFour", ["One.", "Two!", "Three?", "Four"]),
        ("  lead. ", ["  lead."]),
        ("e.g. this", ["e.g.", "this"]),
        ("No break.here", ["No break.here"]),
        ("Tab.\t\tnext\u000bv.\u000bend", ["Tab.", "next\u000bv.", "end"]),
        (". . .", [".", ".", "."]),
        ("   ", []),
    ],
)
def test_sentence_split(spark, body, expected):
    assert _eval(spark, [body], split_sentences("body"))[0] == expected


def test_negators_flip_next_weight_only(spark):
    got = _eval(spark, ["not not good.", "never bad, good.", "no."], sentence_classes("body", LEXICON))
    # only the token right before counts: "not good" is negated once
    assert got == [[1], [4], [2]]


def test_lexicon_with_many_distinct_weights(spark):
    lexicon = {f"w{i}": i - 30 for i in range(60)}
    got = _eval(spark, ["w31.", "w29.", "w59 w1.", "not w32.", "w30."], sentence_classes("body", lexicon))
    assert got == [[3], [1], [2], [0], [2]]


def test_only_words_of_the_lexicon_need_the_token_before(spark):
    lexicon = {"good": 1, "bad": -1, "plain": 0, "not": -1}
    tokens = [["good"], ["not", "good"], ["not", "not", "bad"], ["not", "plain"], [None, "good", None], ["not", None], [], None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(tokens)], "i int, t array<string>")
    scored = df.select("i", class_of_tokens(F.col("t"), lexicon).alias("c"))
    assert [r.c for r in scored.orderBy("i").collect()] == [3, 0, 3, 1, 3, 1, 2, 0]
    assert [r.c for r in df.select("i", class_of_tokens(F.col("t"), {}).alias("c")).orderBy("i").collect()] == [2] * 7 + [0]
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("good") < plan.index("element_at")
