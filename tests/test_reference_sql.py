"""Each job against its reference SQL, on the sf0.01 tables."""

import pytest

from langmood.plans import analyze, raw_sql, raw_text, store_sql
from langmood.testing.compare import compare

STORE_CASES = {
    name: (getattr(analyze, name), getattr(store_sql, name.upper() + "_SQL"))
    for name in [
        "explode_mentions", "comment_sentiment", "language_stats", "language_stats_true_mean",
        "language_subreddit_stats", "language_subreddit_stats_true_mean", "filter_min_support",
        "most_hated_per_subreddit", "most_loved_per_subreddit", "cross_community_pairs",
        "filter_language_cohort", "languages_by_sentiment", "top_languages",
        "language_across_subreddits", "subreddit_view_of_languages", "deep_dive_bars",
        "monthly_sentiment", "cohort_monthly_sentiment", "trend_series", "pair_stats_with_totals",
        "language_sentiment_spread", "gilded_share_per_language", "score_weighted_language_sentiment",
        "language_mention_counts", "subreddit_language_share", "subreddit_sentiment_summary",
        "sentence_class_histogram", "co_mentioned_languages", "distinct_authors_per_language",
        "top_authors_per_language", "monthly_mention_volume", "monthly_sentiment_moving_average",
        "monthly_sentiment_change", "monthly_language_rank", "stored_table_inventory",
        "validate_stored_comments",
    ]
}
STORE_CASES["month_bucket"] = (analyze.month_bucket_of_store, store_sql.MONTH_BUCKET_SQL)

RAW_CASES = {
    name: (getattr(raw_text, name), getattr(raw_sql, name.upper() + "_SQL"))
    for name in [
        "scan_raw_comments", "project_comment_fields", "filter_subreddit_allowlist",
        "quarantine_bad_raw_rows", "duplicate_raw_rows", "latest_comment_versions", "tokenize_text",
        "extract_keywords", "split_sentences", "sentence_sentiment", "long_sentence_guard",
        "import_funnel_counts",
    ]
}


@pytest.mark.parametrize("name", sorted(STORE_CASES))
def test_store_job_matches_sql(spark, small, name):
    job, sql = STORE_CASES[name]
    assert compare(job(spark, small), sql, small) is None


@pytest.mark.parametrize("name", sorted(RAW_CASES))
def test_raw_job_matches_sql(spark, small, name):
    job, sql = RAW_CASES[name]
    assert compare(job(spark, small), sql, small) is None


@pytest.mark.parametrize("name", ["tokenize_text", "sentence_sentiment", "quarantine_bad_raw_rows", "duplicate_raw_rows"])
def test_raw_job_matches_sql_on_odd_rows(spark, data_root, name):
    job, sql = RAW_CASES[name]
    odd = f"{data_root}/odd"
    assert compare(job(spark, odd), sql, odd) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_annotation_agrees_with_text_tables(spark, data_root, folder):
    """Annotated keywords and classes equal the per-body keyword table and
    the per-sentence class table, both of which are checked against SQL."""
    from pyspark.sql import functions as F

    d = f"{data_root}/{folder}"
    key = ["comment_id", "ingested_at"]
    ann = raw_text.annotate_comments(spark, d).dropDuplicates(key)
    kw = raw_text.extract_keywords(spark, d).select(*key, F.col("keywords").alias("body_keywords"))
    cls = (
        raw_text.sentence_sentiment(spark, d)
        .groupBy(*key)
        .agg(F.array_sort(F.collect_list(F.struct("position", "sentence_class"))).alias("pc"))
        .select(*key, F.transform("pc", lambda x: x["sentence_class"]).alias("classes"))
    )
    joined = ann.join(kw, key).join(cls, key, "left")
    bad = joined.where(
        (F.col("keywords") != F.col("body_keywords"))
        | (F.col("sentence_classes") != F.coalesce(F.col("classes"), F.array().cast("array<int>")))
    )
    assert ann.count() == joined.count()
    assert bad.count() == 0
