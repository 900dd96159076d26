"""Checks and summaries of the comment store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langmood.functions.lists import decode_strings
from langmood.operators.ingest import with_keywords
from langmood.schemas import STORED_COLUMNS

CLASS_LIST_PATTERN = r"\A[0-4](,[0-4])*\z"


def validate_stored_comments(stored: DataFrame, communities, terms) -> DataFrame:
    """Stored rows breaking a rule, with the first rule broken:
    unknown_subreddit, empty_keywords, unknown_keyword, bad_class."""
    listed = decode_strings("keywordList")
    known = with_keywords(stored, listed, terms, text="keywordList")
    reason = (
        F.when(~F.col("subreddit").isin(sorted(set(communities))), "unknown_subreddit")
        .when(F.col("keywordList") == "", "empty_keywords")
        .when(F.size("keywords") < F.size(listed), "unknown_keyword")
        .when(
            (F.col("sentiment") != "") & ~F.col("sentiment").rlike(CLASS_LIST_PATTERN), "bad_class"
        )
    )
    return known.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("keywords")


def stored_table_inventory(stored: DataFrame) -> DataFrame:
    """Per table: rows, mentions, creation-time range and repeated rows.

    Identical rows are counted by grouping on all stored columns within the
    table first; that partial aggregate also yields the other figures, so
    the store is scanned once.
    """
    groups = stored.groupBy("table_name", *STORED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    n_keywords = F.size(decode_strings("keywordList"))
    return groups.groupBy("table_name").agg(
        F.sum("n").cast("bigint").alias("comments"),
        F.sum(F.col("n") * n_keywords).cast("bigint").alias("mentions"),
        F.min("createdTimestamp").alias("first_created"),
        F.max("createdTimestamp").alias("last_created"),
        F.sum(F.col("n") - 1).cast("bigint").alias("duplicate_rows"),
    )
