"""Jobs that follow a caller's own list of names through raw comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langmood.operators import names
from langmood.plans.importer import table_name_col, to_stored
from langmood.plans.tables import Tables
from langmood.session import run_dir
from langmood.sources.raw import scan_raw_comments
from langmood.sources.staging import staged
from langmood.sources.store import write_table_dirs
from langmood.vocabulary import read_vocabulary


def track_names(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """How often each tracked name is mentioned, and how kindly.

    The comments that name one are stored below ``store_root``, one directory
    per source table.
    """
    t = Tables(spark, tables_dir)
    vocab = read_vocabulary(spark, communities_path=t.path("community_list"), lexicon_path=t.path("sentiment_lexicon"))
    raw, listed = scan_raw_comments(spark, t.path("name_comments")), t.read("tracked_names")
    annotated = staged(names.annotate_comments_with_names(raw, listed, vocab), "named-comments")
    stored = to_stored(annotated, table_name_col(F.col("source_table")))
    tables = [r[0] for r in stored.select("table_name").distinct().collect()]
    write_table_dirs(stored, store_root or f"{run_dir(spark, 'names')}/store", sorted(tables))
    return names.name_stats(annotated, listed)


def tag_names_in_comments(spark: SparkSession, tables_dir: str, comments: str = "name_comments", listed: str = "tracked_names") -> DataFrame:
    """Every name of a list in every comment body, with its place."""
    t = Tables(spark, tables_dir)
    return names.tag_names(scan_raw_comments(spark, t.path(comments)), t.read(listed))
