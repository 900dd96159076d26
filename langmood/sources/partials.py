"""Language statistics that grow table by table.

For every imported table, sums per language and month and a sketch of the
authors are kept below ``<root>/<table>/``. Statistics for any span come from
merging these few rows; no comments are read again. Adding a table again
publishes a new version of its share, which replaces the earlier one.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langmood.functions.time import month_bucket
from langmood.operators.mentions import explode_mentions
from langmood.operators.stats import DELETED_AUTHOR
from langmood.sources.files import FileSystem
from langmood.sources.store import current_report_path, directory_of, publish_report

#: Sketches of 2^14 buckets estimate authors to about 0.8 %.
SKETCH_SIZE = 14


def add_table(stored: DataFrame, root: str, table: str) -> None:
    """Keep the share of one table's stored comments in the statistics."""
    author = F.when(F.col("author") != DELETED_AUTHOR, F.col("author"))
    sums = [F.sum(F.col(c).cast("double")).alias(c) for c in ("score", "gilded", "sentiment")]
    share = explode_mentions(stored).groupBy("language", month_bucket("created_utc").alias("time")).agg(
        F.count(F.lit(1)).alias("mentions"), *sums, F.hll_sketch_agg(author, SKETCH_SIZE).alias("authors")
    )
    publish_report(share.coalesce(1), root, directory_of(table))


def merged_stats(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Statistics per language and month, and per language over all months (``time`` null).

    ``tables`` restricts them to some of the tables added so far.
    """
    names = FileSystem(spark, root).list_dirs(root)
    paths = [current_report_path(spark, root, name) for name in names if tables is None or unquote(name) in tables]
    paths = [path for path in paths if path]
    if not paths:
        raise FileNotFoundError(f"no table has been added under {root}")
    shares = spark.read.parquet(*paths)
    means = [(F.sum(c) / F.sum("mentions")).alias(f"avg_{c}") for c in ("score", "gilded", "sentiment")]
    authors = F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double").alias("authors_estimate")
    measures = [F.sum("mentions").alias("mentions"), *means, authors]
    by_month = shares.groupBy("language", "time").agg(*measures)
    overall = shares.groupBy("language", F.lit(None).cast("string").alias("time")).agg(*measures)
    return by_month.unionByName(overall)
