"""Raw comment sources: warehouse table exports and JSON-lines export files.

Schemas are always declared. The numeric fields are read as text, because
warehouse exports quote integers; parsing happens later, where a bad value
can be reported instead of silently becoming null at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langmood.schemas import EXPORT_LINE_SCHEMA, RAW_COMMENT_SCHEMA


def scan_raw_comments(
    spark: SparkSession,
    path: str | list[str],
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Every raw comment row, repeats kept, columns unchanged.

    ``fmt`` is any Spark source that honours a declared schema ("parquet",
    "json", "orc", or a warehouse connector); ``options`` go to the reader.
    """
    reader = spark.read.schema(RAW_COMMENT_SCHEMA).format(fmt)
    if options:
        reader = reader.options(**options)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.load(paths).select(*RAW_COMMENT_SCHEMA.fieldNames())


def stream_raw_comments(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw comments as a stream of arriving files, with the declared schema."""
    reader = spark.readStream.schema(RAW_COMMENT_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(*RAW_COMMENT_SCHEMA.fieldNames())


def scan_export_lines(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Lines of JSON-lines export files as ``(export_file, line_no, record)``."""
    paths = [path] if isinstance(path, str) else list(path)
    return (
        spark.read.schema(EXPORT_LINE_SCHEMA)
        .format(fmt)
        .load(paths)
        .select(*EXPORT_LINE_SCHEMA.fieldNames())
    )

