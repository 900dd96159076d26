"""Jobs over raw comments: field checks, filters, text tables and the
annotation that the import stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langmood.operators import comparisons, ingest, mentions, sentences
from langmood.plans.tables import Tables
from langmood.session import run_dir
from langmood.sources import history
from langmood.sources.store import current_report_path, publish_report


def scan_raw_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).raw_comments()


def project_comment_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.project_comment_fields(Tables(spark, tables_dir).raw_comments())


def filter_subreddit_allowlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ingest.filter_subreddit_allowlist(t.raw_comments(), t.vocabulary.communities)


def filter_has_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ingest.filter_has_keyword(t.raw_comments(), t.vocabulary.communities, t.vocabulary.terms)


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentences.tokenize_text(Tables(spark, tables_dir).raw_comments())


def extract_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sentences.keywords_per_body(t.raw_comments(), t.vocabulary.terms)


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentences.sentence_table(Tables(spark, tables_dir).raw_comments())


def sentence_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sentences.sentence_sentiment(t.raw_comments(), t.vocabulary.lexicon)


def long_sentence_guard(spark: SparkSession, tables_dir: str, max_tokens: int = 70) -> DataFrame:
    return sentences.long_sentences(Tables(spark, tables_dir).raw_comments(), max_tokens)


def annotate_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ingest.annotate_comments(t.raw_comments(), t.vocabulary)


def encode_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored texts of each annotated comment, one row per comment version."""
    annotated = annotate_comments(spark, tables_dir).dropDuplicates(["comment_id", "ingested_at"])
    return mentions.encode_lists(annotated).select(
        "comment_id", "ingested_at", "keywordList", "sentiment"
    )


def lexicon_coverage(spark: SparkSession, tables_dir: str, max_tokens: int = 70) -> DataFrame:
    t = Tables(spark, tables_dir)
    importable = ingest.importable_rows(t.raw_comments(), t.vocabulary)
    return sentences.lexicon_coverage(importable, t.vocabulary.lexicon, max_tokens)


def duplicate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.duplicate_raw_rows(Tables(spark, tables_dir).raw_comments())


def upsert_latest(arrivals: DataFrame, root: str, name: str = "latest_comments") -> DataFrame:
    """Merge ``arrivals`` into the stored table of latest comment versions.

    The merged table is committed as a new version, so readers see the state
    before or after the merge and a failed run can be repeated.
    """
    spark = arrivals.sparkSession
    current = current_report_path(spark, root, name)
    merged = ingest.merge_latest(spark.read.parquet(current), arrivals) if current else ingest.latest_versions(arrivals)
    return spark.read.parquet(publish_report(merged, root, name))


def latest_comment_versions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The newest version of every comment, merged into the table kept under ``root``."""
    return upsert_latest(Tables(spark, tables_dir).raw_comments(), root or run_dir(spark, "latest"))


def comment_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """All versions of every comment, merged one source table at a time."""
    raw = Tables(spark, tables_dir).raw_comments()
    root = root or run_dir(spark, "history")
    for (table,) in raw.select("source_table").distinct().collect():
        history.merge_versions(raw.where(F.col("source_table") == table), root)
    return history.read_versions(spark, root)


def language_head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of two languages comes off better in the comments that name both."""
    t = Tables(spark, tables_dir)
    return comparisons.head_to_head(ingest.latest_versions(t.raw_comments()), t.vocabulary)


def distinctive_words_per_language(spark: SparkSession, tables_dir: str, min_comments: int = 40, top: int = 20) -> DataFrame:
    """The words that stand out in the comments naming each language."""
    t = Tables(spark, tables_dir)
    return comparisons.distinctive_words(ingest.latest_versions(t.raw_comments()), t.vocabulary, min_comments, top)


def import_funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ingest.import_funnel_counts(t.raw_comments(), t.vocabulary)


def write_quarantine(failing: DataFrame, path: str) -> DataFrame:
    """Write failing rows to a quarantine table and read it back."""
    failing.write.mode("errorifexists").parquet(path)
    return failing.sparkSession.read.parquet(path)


def quarantine_bad_raw_rows(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    failing = ingest.quarantine_reasons(Tables(spark, tables_dir).raw_comments())
    path = quarantine_path or f"{run_dir(spark, 'quarantine')}/raw_comments"
    return write_quarantine(failing, path)
