"""Declared schemas of every table the library reads or writes.

Sources are never schema-inferred: raw numeric fields are read as text so
that quoted and unquoted numbers both survive, and the stored layout is
fixed so that a glob over many table directories always types the same way.
"""

from pyspark.sql import types as T

# Raw comments as exported from the warehouse; the three numbers stay text.
RAW_COMMENT_SCHEMA = T.StructType(
    [
        T.StructField("comment_id", T.LongType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("created_utc", T.StringType()),
        T.StructField("score", T.StringType()),
        T.StructField("gilded", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# One line of a JSON-lines export file.
EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("export_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)

# Fields of one export record. Numbers may be JSON numbers or strings, so
# they are kept as raw JSON text and validated afterwards.
EXPORT_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("created_utc", T.StringType()),
        T.StructField("score", T.StringType()),
        T.StructField("gilded", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# The stored layout written by the import, one directory per table.
STORED_COLUMNS = [
    "subreddit",
    "author",
    "createdTimestamp",
    "score",
    "timesGilded",
    "keywordList",
    "sentiment",
]

STORED_SCHEMA = T.StructType(
    [
        T.StructField("subreddit", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("createdTimestamp", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("timesGilded", T.LongType()),
        T.StructField("keywordList", T.StringType()),
        T.StructField("sentiment", T.StringType()),
    ]
)

# The stored layout plus the table it belongs to (its directory name).
STORED_WITH_TABLE_SCHEMA = T.StructType(
    STORED_SCHEMA.fields + [T.StructField("table_name", T.StringType())]
)

SENTENCE_LABEL_SCHEMA = T.StructType(
    [
        T.StructField("sentence_id", T.LongType()),
        T.StructField("sentence", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("split", T.StringType()),
    ]
)

MENTION_COLUMNS = [
    "language",
    "subreddit",
    "author",
    "created_utc",
    "score",
    "gilded",
    "sentiment",
]
