"""What is learned from labels, on rows that were held out, and the lexicon against labels."""

from collections import Counter

from pyspark.sql import functions as F

from langmood.operators import ambiguity, classifier
from langmood.plans import learned
from langmood.plans.tables import Tables
from langmood.sources.staging import staged
from plain_text import sentence_class, tokens


def test_confusion_matrix_equals_recount(spark, small):
    t = Tables(spark, small)
    labels = t.read("sentence_labels").collect()
    expected = Counter((r.label, sentence_class(tokens(r.sentence), t.vocabulary.lexicon)) for r in labels)
    of_label = Counter(r.label for r in labels)
    found = learned.lexicon_confusion_matrix(spark, small).collect()
    assert {tuple(r) for r in found} == {(label, c, n, n / of_label[label]) for (label, c), n in expected.items()}


def test_classifier_beats_the_largest_class_on_held_out_sentences(spark, small):
    labels = Tables(spark, small).read("sentence_labels")
    test = labels.where("split = 'test'").select("sentence_id", "label").collect()
    predicted = {r.sentence_id: r.predicted_class for r in learned.learned_sentence_classifier(spark, small).collect()}
    right = sum(predicted[r.sentence_id] == r.label for r in test) / len(test)
    assert right > max(Counter(r.label for r in test).values()) / len(test)


def test_languages_are_told_from_ordinary_words(spark, small):
    """On held-out places, and on ordinary uses of go that are made up for this test."""
    t = Tables(spark, small)
    ordinary = ["I have to go home now.", "We go back there.", "They go out tonight.", "Let us go home."]
    training = ["I have to walk home now.", "We came back there.", "They went out tonight.", "Let us run home.", "You have to come home."]
    row = lambda i, body: (-i, "archive:made.up", "dailyphotos", "someone", "1262304000", "1", "0", body)
    schema = "comment_id long, source_table string, subreddit string, author string, created_utc string, score string, gilded string, body string"
    made_up = [row(i, training[i % 5]) for i in range(1, 2000)] + [row(5000 + i, body) for i, body in enumerate(ordinary)]
    raw = t.raw_comments().unionByName(spark.createDataFrame(made_up, schema).withColumn("ingested_at", F.timestamp_seconds(F.lit(0))))
    labelled = staged(ambiguity.labelled_places(raw, t.vocabulary.terms), "labelled")
    model = ambiguity.fit_model(labelled)
    always = labelled.where("held_out").agg(F.avg("label")).first()[0]
    assert 0.4 < always < 0.6 and ambiguity.accuracy(model, labelled) > 0.9
    judged = ambiguity.judge_ambiguous(raw, model)
    assert judged.where("comment_id <= -5000 AND is_language").count() == 0
    assert judged.where("comment_id > 0").agg(F.avg(F.col("is_language").cast("double"))).first()[0] > 0.9


def test_neighbours_are_put_together_for_wanted_places_only(spark):
    words = spark.sql("SELECT 1L AS comment_id, timestamp_seconds(0) AS ingested_at, 'x' AS subreddit, split('we go on with go', ' ') AS tokens")
    found = ambiguity._places(words, lambda name, position: (name == "go") & (position > 1)).collect()
    assert [(r.position, r.name, r.context) for r in found] == [(4, "go", ["-2 on", "-1 with", "1 ", "2 "])]
