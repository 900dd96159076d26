"""The import command: raw comments -> annotated comments -> one stored
Parquet directory per source table.

One Spark job annotates every requested table in a single scan and writes
all of them (see ``sources.store.write_table_dirs``); table directories are
committed one by one, so an interrupted import can be resumed by importing
the same list again with ``mode="resume"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from langmood.functions.numbers import parse_long
from langmood.operators import ingest, mentions
from langmood.plans.tables import Tables
from langmood.schemas import STORED_COLUMNS
from langmood.session import run_dir
from langmood.sources.store import completed_tables, scan_stored, write_table_dirs
from langmood.vocabulary import Vocabulary


def table_name_of(source_table: str) -> str:
    """'project:dataset.2009' -> '2009': the text after the last '.'."""
    return source_table.rsplit(".", 1)[-1]


def table_name_col(source_table: Column) -> Column:
    return F.substring_index(source_table, ".", -1)


def to_stored(annotated: DataFrame, table_name: Column) -> DataFrame:
    """Annotated comments in the stored layout, plus ``table_name``."""
    encoded = mentions.encode_lists(annotated)
    return encoded.select(
        "subreddit",
        "author",
        F.col("created_utc").alias("createdTimestamp"),
        "score",
        F.col("gilded").alias("timesGilded"),
        "keywordList",
        "sentiment",
        table_name.alias("table_name"),
    )


def source_tables(raw: DataFrame) -> list[str]:
    """Distinct source table names (a metadata-sized list)."""
    return sorted(r[0] for r in raw.select("source_table").distinct().collect())


def import_tables(
    raw: DataFrame,
    vocab: Vocabulary,
    store_root: str,
    tables: list[str] | None = None,
    mode: str = "errorifexists",
    strict: bool = False,
    classes: Column | None = None,
) -> list[str]:
    """Import source tables into ``store_root``; returns the table names written.

    Two sources mapping to one table name are rejected before any write. In
    the default mode an existing table directory fails the import before
    anything is written; ``mode="resume"`` reads and writes only tables whose
    directory is missing or incomplete.
    """
    tables = list(tables) if tables is not None else source_tables(raw)
    names: dict[str, str] = {}
    for t in tables:
        name = table_name_of(t)
        if name in names.values():
            raise ValueError(f"source tables {sorted(k for k, v in names.items() if v == name) + [t]} share table name {name!r}")
        names[t] = name
    if mode == "resume":
        done = set(completed_tables(raw.sparkSession, store_root))
        tables = [t for t in tables if names[t] not in done]
    subset = raw.where(F.col("source_table").isin(tables))
    annotated = ingest.annotate_comments(subset, vocab, strict=strict, classes=classes)
    stored = to_stored(annotated, table_name_col(F.col("source_table")))
    return write_table_dirs(stored, store_root, [names[t] for t in tables], mode=mode)


def import_comment_tables(
    spark: SparkSession,
    tables_dir: str,
    store_root: str | None = None,
    tables: list[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Import the raw tables and return every stored row read back."""
    t = Tables(spark, tables_dir)
    root = store_root or f"{run_dir(spark, 'import')}/store"
    written = import_tables(t.raw_comments(), t.vocabulary, root, tables, strict=strict)
    return scan_stored(spark, root, written)


def resume_import(
    spark: SparkSession,
    tables_dir: str,
    store_root: str,
    tables: list[str] | None = None,
) -> DataFrame:
    """Rerun an interrupted import; returns the rows written by this run."""
    t = Tables(spark, tables_dir)
    written = import_tables(t.raw_comments(), t.vocabulary, store_root, tables, mode="resume")
    return scan_stored(spark, store_root, written)


def reimport_table(
    spark: SparkSession,
    tables_dir: str,
    store_root: str,
    source_table: str = "archive:comments.2010",
) -> DataFrame:
    """Replace one table's directory with a fresh import of that table."""
    t = Tables(spark, tables_dir)
    import_tables(t.raw_comments(), t.vocabulary, store_root, [source_table], mode="overwrite")
    return scan_stored(spark, store_root, [table_name_of(source_table)])


# -- JSON-lines exports -------------------------------------------------------

STRING_FIELDS = ("subreddit", "author", "body")
NUMBER_FIELDS = ("created_utc", "score", "gilded")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _string_field(v: Column, name: str) -> Column:
    """The field when it is a JSON string, else null."""
    f = _field(v, name)
    return F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(f, "$", "string"))


def _number_field(v: Column, name: str) -> Column:
    """Integer text of a JSON integer or of a string of '-' and digits.

    Anything else (floats, exponents, booleans, objects, bad strings)
    becomes the text 'x', which fails the import's number rule. A JSON
    integer within 64 bits is the only number kind accepted: the parser
    stores "12.0" as DECIMAL(2,0), so decimals of scale 0 are refused too.
    """
    f = _field(v, name)
    kind = F.schema_of_variant(f)
    as_string = F.try_variant_get(f, "$", "string")
    return (
        F.when(kind == "STRING", F.when(parse_long(as_string).isNotNull(), as_string).otherwise("x"))
        .when(kind == "BIGINT", F.try_variant_get(f, "$", "bigint").cast("string"))
        .when(f.isNotNull(), F.lit("x"))
    )


def parse_export_lines(lines: DataFrame, table_name: str) -> tuple[DataFrame, DataFrame]:
    """Parse export lines into raw-comment rows and quarantined lines.

    Each line is parsed into a VARIANT, as the only element of a JSON array,
    so text after the object makes the line invalid. Only a bracket after a
    brace could end that array early; such lines must also be valid as the
    only field of an object. A line that is
    empty or not exactly one JSON object is quarantined with its file and
    line number.
    Extra fields are ignored.
    """
    as_field = F.try_parse_json(F.concat(F.lit('{"record":'), "record", F.lit("}")))
    ends_itself = ~F.col("record").rlike(r"\}\s*\]") | as_field.isNotNull()
    parsed = lines.select(
        "export_file", "line_no", "record", F.when(ends_itself, F.try_parse_json(F.concat(F.lit("["), "record", F.lit("]")))).alias("all")
    ).select(
        "export_file",
        "line_no",
        "record",
        F.when(F.try_variant_get("all", "$[1]", "variant").isNull(), F.try_variant_get("all", "$[0]", "variant")).alias("v"),
    )
    is_object = F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False))
    bad = parsed.where(~is_object).select(
        "export_file",
        "line_no",
        "record",
        F.when(F.trim("record") == "", "empty_line").otherwise("unparsable").alias("reason"),
    )
    v = F.col("v")
    good = parsed.where(is_object).select(
        F.lit(None).cast("bigint").alias("comment_id"),
        F.lit(table_name).alias("source_table"),
        _string_field(v, "subreddit").alias("subreddit"),
        _string_field(v, "author").alias("author"),
        _number_field(v, "created_utc").alias("created_utc"),
        _number_field(v, "score").alias("score"),
        _number_field(v, "gilded").alias("gilded"),
        _string_field(v, "body").alias("body"),
        F.lit(None).cast("timestamp").alias("ingested_at"),
    )
    return good, bad


def import_json_exports(
    spark: SparkSession,
    tables_dir: str,
    store_root: str | None = None,
    table_name: str = "exports",
    quarantine_path: str | None = None,
) -> DataFrame:
    """Import export lines into ``<store_root>/<table_name>/``; bad lines go
    to the quarantine table. Returns the stored rows read back."""
    t = Tables(spark, tables_dir)
    work = run_dir(spark, "json_import") if store_root is None or quarantine_path is None else None
    root = store_root or f"{work}/store"
    good, bad = parse_export_lines(t.export_lines(), table_name)
    bad.write.mode("errorifexists").parquet(quarantine_path or f"{work}/quarantine")
    annotated = ingest.annotate_comments(good, t.vocabulary)
    stored = to_stored(annotated, F.lit(table_name))
    write_table_dirs(stored, root, [table_name])
    return scan_stored(spark, root, [table_name]).select(*STORED_COLUMNS, "table_name")


# -- store sinks and reports ---------------------------------------------------


def table_names(stored: DataFrame) -> list[str]:
    """Distinct table names of stored rows (a metadata-sized list)."""
    return sorted(r[0] for r in stored.select("table_name").distinct().collect())


def store_as_table_dirs(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Write the store table as one directory per table name; read it back."""
    stored = Tables(spark, tables_dir).store()
    root = store_root or f"{run_dir(spark, 'store')}/store"
    write_table_dirs(stored, root, table_names(stored))
    return scan_stored(spark, root)


def publish_language_view(
    spark: SparkSession,
    tables_dir: str,
    report_root: str | None = None,
    name: str = "view_of_scala",
    language: str = "scala",
    fmt: str = "parquet",
) -> DataFrame:
    """Publish how each community rates ``language``; read the report back."""
    from langmood.operators import reports, stats
    from langmood.sources.store import publish_report, read_report

    pairs = stats.language_subreddit_stats(mentions.explode_mentions(Tables(spark, tables_dir).store()))
    root = report_root or f"{run_dir(spark, 'reports')}"
    publish_report(reports.language_across_subreddits(pairs, language), root, name, fmt)
    return read_report(spark, root, name, fmt)
