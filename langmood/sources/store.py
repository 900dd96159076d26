"""The comment store: one Parquet directory per imported table, plus named
report publishing.

Layout: ``<root>/<table_name>/part-*.parquet`` in the stored layout (the
seven stored columns; the table name, percent-encoded where needed, is the
directory). A table directory is created by a single rename after all of its
files and its ``_SUCCESS`` marker are written. A replaced table is first moved
aside to a hidden ``_replaced-*`` directory, which is left to the operator's
retention policy.

Reports are versioned: ``<root>/<name>/v<millis>-<id>/`` is written by one
Spark job whose ``_SUCCESS`` marker commits it, and readers take the newest
committed version. Publishing again therefore replaces what readers see in
one step; they never see a mix of two versions. Older versions are left in
place for the operator's retention policy to remove.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterable
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langmood.schemas import STORED_COLUMNS, STORED_SCHEMA
from langmood.sources.files import SUCCESS_MARKER, FileSystem


class TableExistsError(RuntimeError):
    """A stored table directory already exists and may not be overwritten."""


def directory_of(table: str) -> str:
    """Directory name of a table, readable whatever characters its name has.

    Characters that paths or globs treat specially are percent-encoded, and so
    is the first one of names that would be hidden or taken for a stream's
    batch folder.
    """
    if not table:
        raise ValueError("a stored table needs a name")
    name = quote(table, safe="")
    if name.startswith(("_", ".")) or re.fullmatch("batch-[0-9]+", name):
        name = f"%{ord(name[0]):02X}{name[1:]}"
    return name


def _table_name_from_path(path_col):
    # ".../<root>/<directory>/part-x.parquet" or, for tables appended by a
    # stream, ".../<root>/<directory>/batch-<id>/part-x.parquet"
    part = lambda from_end: F.substring_index(F.substring_index(path_col, "/", -from_end), "/", 1)
    directory = F.when(part(2).rlike("^batch-[0-9]+$"), part(3)).otherwise(part(2))
    # the path is itself encoded, so names are decoded twice; "+" is no space
    decoded = lambda c: F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    # runs for every row, and most names have nothing to decode
    return F.when(directory.contains("%"), decoded(decoded(directory))).otherwise(directory)


def scan_stored(spark: SparkSession, root: str, tables: Iterable[str] | None = None) -> DataFrame:
    """Every stored row of every table directory under ``root`` as one bag.

    ``tables`` restricts the read to those directories; only they are
    listed and scanned. Hidden entries ('_' or '.' prefix, e.g. staging
    folders) are never read.
    """
    root = root.rstrip("/")
    fs = FileSystem(spark, root)
    names = sorted({directory_of(t) for t in tables}) if tables is not None else fs.list_dirs(root)
    if not names:
        return spark.createDataFrame([], STORED_SCHEMA).withColumn("table_name", F.lit(None).cast("string"))
    paths = [f"{root}/{n}" for n in names]
    df = spark.read.schema(STORED_SCHEMA).option("recursiveFileLookup", "true").parquet(*paths)
    return df.select(*STORED_COLUMNS, _table_name_from_path(F.col("_metadata.file_path")).alias("table_name"))


def read_store_table(spark: SparkSession, path: str) -> DataFrame:
    """A store kept as one table with a ``table_name`` column."""
    return spark.read.parquet(path).select(*STORED_COLUMNS, "table_name")


def completed_tables(spark: SparkSession, root: str) -> list[str]:
    fs = FileSystem(spark, root)
    return [unquote(n) for n in fs.list_dirs(root) if fs.is_complete(f"{root.rstrip('/')}/{n}")]


def write_table_dirs(
    stored: DataFrame,
    root: str,
    table_names: Iterable[str],
    mode: str = "errorifexists",
) -> list[str]:
    """Write stored rows (with ``table_name``) as ``<root>/<table_name>/``.

    ``table_names`` lists every table the rows may carry; it is checked up
    front, so an existing directory fails the call before anything is
    written ("errorifexists") or is skipped ("ignore"); "overwrite"
    replaces the directories it writes, each by renames only, so that readers
    never see part of a table; "resume" skips complete directories
    and replaces incomplete ones (left by an interrupted run). All tables are written by a single
    Spark job into a hidden staging folder, then each table directory is
    moved into place and marked complete. Returns the tables written.
    """
    if mode not in ("errorifexists", "error", "ignore", "overwrite", "resume"):
        raise ValueError(f"unsupported mode {mode!r}")
    spark = stored.sparkSession
    root = root.rstrip("/")
    fs = FileSystem(spark, root)
    names = list(dict.fromkeys(table_names))
    targets = {n: f"{root}/{directory_of(n)}" for n in names}
    existing = [n for n in names if fs.exists(targets[n])]
    if existing and mode in ("errorifexists", "error"):
        raise TableExistsError(f"table directories already exist under {root}: {existing}")
    if mode == "ignore":
        names = [n for n in names if n not in existing]
    if mode == "resume":
        names = [n for n in names if not fs.is_complete(targets[n])]
    if not names:
        return []

    staging = f"{root}/_staging-{uuid.uuid4().hex}"
    (
        stored.where(F.col("table_name").isin(names))
        .select(*STORED_COLUMNS, "table_name")
        .write.partitionBy("table_name")
        .parquet(staging)
    )
    written = {unquote(d.split("=", 1)[1]): f"{staging}/{d}" for d in _partition_dirs(fs, staging)}
    for number, name in enumerate(names):
        target, src = targets[name], written.get(name)
        if src is None:
            # a table with no kept rows is still stored, as an empty directory
            src = f"{staging}/empty-{number}"
            spark.createDataFrame([], STORED_SCHEMA).write.parquet(src)
        fs.touch(f"{src}/{SUCCESS_MARKER}")
        if fs.exists(target):
            fs.rename(target, f"{root}/_replaced-{uuid.uuid4().hex}")
        fs.rename(src, target)
    fs.delete_own(staging)
    return names


def _partition_dirs(fs: FileSystem, staging: str) -> list[str]:
    if not fs.exists(staging):
        return []
    out = []
    for status in fs._fs.listStatus(fs._path(staging)):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("table_name="):
            out.append(name)
    return out


def publish_report(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> str:
    """Publish ``df`` as report ``name``; returns the committed version path."""
    version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"
    path = f"{root.rstrip('/')}/{name}/{version}"
    df.write.format(fmt).mode("errorifexists").save(path)
    return path


def current_report_path(spark: SparkSession, root: str, name: str) -> str | None:
    base = f"{root.rstrip('/')}/{name}"
    fs = FileSystem(spark, base)
    versions = [v for v in fs.list_dirs(base) if v.startswith("v") and fs.is_complete(f"{base}/{v}")]
    return f"{base}/{max(versions)}" if versions else None


def read_report(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The newest committed version of report ``name``."""
    path = current_report_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no published report {name!r} under {root}")
    return spark.read.format(fmt).load(path)
