"""Jobs that learn from labelled sentences or comments, or measure against them."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from langmood.functions.sentiment import class_of_tokens
from langmood.functions.text import tokenize
from langmood.operators import ambiguity, classifier, ingest
from langmood.plans.importer import table_name_col, to_stored
from langmood.plans.tables import Tables
from langmood.schemas import SENTENCE_LABEL_SCHEMA
from langmood.session import run_dir
from langmood.sources.staging import staged
from langmood.sources.store import scan_stored, write_table_dirs
from langmood.vocabulary import Vocabulary


def train_and_save(spark: SparkSession, labels_path: str, model_path: str) -> PipelineModel:
    labelled = spark.read.schema(SENTENCE_LABEL_SCHEMA).parquet(labels_path)
    model = classifier.train_sentence_classifier(labelled)
    model.write().save(model_path)
    return model


def learned_sentence_classifier(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on the labelled train split, save the model, predict the test split."""
    t = Tables(spark, tables_dir)
    path = model_path or f"{run_dir(spark, 'model')}/sentence_classifier"
    model = train_and_save(spark, t.path("sentence_labels"), path)
    test = spark.read.schema(SENTENCE_LABEL_SCHEMA).parquet(t.path("sentence_labels")).where(
        F.col("split") == "test"
    )
    return classifier.predict_classes(PipelineModel.load(path), test.drop("label"))


def import_with_model(
    spark: SparkSession, raw: DataFrame, vocab: Vocabulary, model, store_root: str, tables: list[str] | None = None
) -> DataFrame:
    """The import with model-scored sentences; returns the stored rows."""
    from langmood.plans.importer import source_tables, table_name_of

    tables = tables if tables is not None else source_tables(raw)
    annotated = ingest.annotate_comments_with_model(raw.where(F.col("source_table").isin(tables)), vocab, model)
    stored = to_stored(annotated, table_name_col(F.col("source_table")))
    written = write_table_dirs(stored, store_root, [table_name_of(x) for x in tables])
    return scan_stored(spark, store_root, written)


def model_scored_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the raw tables with the learned classifier in place of the lexicon."""
    t = Tables(spark, tables_dir)
    work = run_dir(spark, "model_import")
    model = train_and_save(spark, t.path("sentence_labels"), f"{work}/sentence_classifier")
    return import_with_model(spark, t.raw_comments(), t.vocabulary, model, f"{work}/store")


def lexicon_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lexicon's classes against the hand-labelled ones, each text taken as one sentence."""
    t = Tables(spark, tables_dir)
    labelled = spark.read.schema(SENTENCE_LABEL_SCHEMA).parquet(t.path("sentence_labels"))
    tokens = labelled.select("label", F.explode(F.array(tokenize("sentence"))).alias("tokens"))
    classes = tokens.select("label", class_of_tokens(F.col("tokens"), t.vocabulary.lexicon).alias("predicted_class"))
    counts = classes.groupBy("label", "predicted_class").agg(F.count(F.lit(1)).alias("sentences"))
    return counts.withColumn("share", F.col("sentences") / F.sum("sentences").over(Window.partitionBy("label")))


def ambiguous_language_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``go``, ``r`` and the like in the comments, and whether the language is meant.

    ``accuracy`` is the model's share of right answers on labelled places that
    it was not fitted to, half of which are languages.
    """
    t = Tables(spark, tables_dir)
    raw = t.raw_comments()
    labelled = staged(ambiguity.labelled_places(raw, t.vocabulary.terms), "labelled-places")
    model = ambiguity.fit_model(labelled)
    judged = ambiguity.judge_ambiguous(raw, model)
    return judged.withColumn("accuracy", F.lit(ambiguity.accuracy(model, labelled)))
