"""Import-side operators over raw comments: field projection and validation,
community and keyword filters, annotation, quarantine, duplicate and
re-crawl handling, and the import funnel.

Cheap tests run first: the community hash-set test and the field checks are
plain codegen'd predicates, so the tokenizer only sees rows that can still
be kept, and sentence scoring only rows that have a keyword.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from langmood.functions.numbers import is_long_text, parse_long
from langmood.functions.sentiment import MAX_SENTENCE_TOKENS, class_of_tokens
from langmood.functions.text import keep_terms, split_sentences, tokenize, tokenize_lowered
from langmood.vocabulary import Vocabulary

NUMERIC_FIELDS = ("created_utc", "score", "gilded")


def project_comment_fields(raw: DataFrame) -> DataFrame:
    """Fields the import needs: community lower-cased, numbers parsed (null
    when not a plain 64-bit integer), everything else copied."""
    return raw.select(
        "comment_id",
        F.lower("subreddit").alias("subreddit"),
        "author",
        parse_long("created_utc").alias("created_utc"),
        parse_long("score").alias("score"),
        parse_long("gilded").alias("gilded"),
        "body",
        "ingested_at",
    )


def listed_community(subreddit: Column, communities) -> Column:
    """Lower-cased name (no trimming) is one of ``communities``."""
    return F.lower(subreddit).isin(sorted(set(communities)))


def filter_subreddit_allowlist(raw: DataFrame, communities) -> DataFrame:
    """Raw rows posted in a listed community, community lower-cased."""
    return raw.where(listed_community(F.col("subreddit"), communities)).withColumn(
        "subreddit", F.lower("subreddit")
    )


def valid_fields() -> Column:
    """Author present and the three numbers plain 64-bit integers."""
    ok = F.col("author").isNotNull()
    for name in NUMERIC_FIELDS:
        ok = ok & is_long_text(F.col(name))
    return ok


def with_keywords(df: DataFrame, tokens: Column, terms, text: str = "body") -> DataFrame:
    """Adds ``keywords``: those of ``tokens`` that are a term, in order.

    ``terms`` is a list, matched inside each task, or a DataFrame ``term`` of
    any size, joined with the tokens. Equal texts have equal keywords, so the
    join works on texts by their hash and repeated ones are reduced before
    the exchange; ``text`` names the column that the tokens come from. A
    stream needs a list.
    """
    if not isinstance(terms, DataFrame):
        return df.withColumn("keywords", keep_terms(tokens, terms))
    key = F.sha2(text, 256).alias("_text")
    used = df.select(key, F.posexplode(tokens).alias("at", "term")).join(terms.distinct(), "term")
    found = used.groupBy("_text").agg(F.sort_array(F.collect_set(F.struct("at", "term")))["term"].alias("keywords"))
    joined = df.withColumn("_text", key).join(found, "_text", "left").drop("_text")
    return joined.withColumn("keywords", F.coalesce("keywords", F.array().cast("array<string>")))


def filter_has_keyword(raw: DataFrame, communities, terms) -> DataFrame:
    """Listed-community raw rows whose body names a keyword, with ``keywords``."""
    listed = filter_subreddit_allowlist(raw, communities).where(F.col("body").isNotNull())
    return with_keywords(listed, tokenize("body"), terms).where(F.size("keywords") > 0)


def sentence_tokens(body: Column) -> Column:
    """array<array<string>>: the tokens of each sentence of a body."""
    return F.transform(split_sentences(F.lower(body)), lambda s: tokenize_lowered(s))


def with_sentence_tokens(df: DataFrame) -> DataFrame:
    """Adds ``_toks``, the per-sentence tokens, computed once per row.

    Binding the array through a one-element ``explode`` makes it a
    generator output, which later filters and projections read instead of
    re-running the tokenizer (Catalyst would otherwise inline it into both
    the keyword filter and the projection).
    """
    return df.select("*", F.explode(F.array(sentence_tokens(F.col("body")))).alias("_toks"))


def annotate_comments(
    raw: DataFrame,
    vocab: Vocabulary,
    strict: bool = False,
    max_tokens: int = MAX_SENTENCE_TOKENS,
    classes: Column | None = None,
) -> DataFrame:
    """Each raw comment to zero or one annotated comment.

    Kept: listed community, non-null body with a keyword, author present and
    valid numbers. Invalid rows that otherwise qualify are dropped, or fail
    the job when ``strict``. ``classes`` replaces lexicon scoring with
    another per-body expression giving ``array<int>`` sentence classes; by
    default the vocabulary's lexicon scores each sentence. Each body is
    tokenized once, sentence by sentence; keywords and classes both come
    from those tokens.
    """
    listed = raw.where(
        listed_community(F.col("subreddit"), vocab.communities) & F.col("body").isNotNull()
    )
    if not strict:
        listed = listed.where(valid_fields())
    tokenized = with_sentence_tokens(listed)
    # tokens never span a sentence break, so these are the whole body's keywords
    checked = with_keywords(tokenized, F.flatten("_toks"), vocab.terms).where(F.size("keywords") > 0)
    if strict:
        checked = checked.withColumn(
            "keywords",
            F.when(valid_fields(), F.col("keywords")).otherwise(
                F.raise_error(
                    F.concat(
                        F.lit("invalid raw comment "),
                        F.coalesce(F.col("comment_id").cast("string"), F.lit("?")),
                    )
                ).cast("array<string>")
            ),
        )
    if classes is None:
        classes = F.transform("_toks", lambda toks: class_of_tokens(toks, vocab.lexicon, max_tokens))
    return checked.select(
        "comment_id",
        "source_table",
        F.lower("subreddit").alias("subreddit"),
        "author",
        parse_long("created_utc").alias("created_utc"),
        parse_long("score").alias("score"),
        parse_long("gilded").alias("gilded"),
        "keywords",
        classes.alias("sentence_classes"),
        "ingested_at",
    )


def importable_tokens(raw: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Raw rows the import keeps, plus ``keywords`` and the tokens of each sentence (``_toks``)."""
    listed = raw.where(
        listed_community(F.col("subreddit"), vocab.communities)
        & F.col("body").isNotNull()
        & valid_fields()
    )
    tokenized = with_sentence_tokens(listed)
    return with_keywords(tokenized, F.flatten("_toks"), vocab.terms).where(F.size("keywords") > 0)


def importable_rows(raw: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Raw rows the import keeps, unchanged, plus their ``keywords``."""
    return importable_tokens(raw, vocab).drop("_toks")


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Raw rows that break a field rule, with the first rule broken."""
    reason = (
        F.when(F.col("subreddit").isNull(), "null_subreddit")
        .when(F.col("author").isNull(), "null_author")
        .when(~is_long_text("created_utc"), "bad_created_utc")
        .when(~is_long_text("score"), "bad_score")
        .when(~is_long_text("gilded"), "bad_gilded")
        .when(F.col("body").isNull(), "null_body")
    )
    return (
        raw.select("comment_id", "source_table", "ingested_at", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def duplicate_raw_rows(raw: DataFrame) -> DataFrame:
    """Groups of identical raw rows that arrived more than once.

    Rows are grouped by all columns, nulls being equal to nulls only; the
    partial aggregate collapses repeats before the exchange.
    """
    return (
        raw.groupBy(*raw.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("comment_id", "ingested_at", "copies")
    )


def latest_versions(raw: DataFrame, key: str = "comment_id", order: str = "ingested_at") -> DataFrame:
    """One row per key: the one with the greatest ``order`` value.

    ``max_by`` is an aggregate, so each map task first keeps one row per key
    and a key holding a large share of the rows cannot overload one task.
    """
    cols = [c for c in raw.columns if c != key]
    return (
        raw.groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_latest"))
        .select(key, *[F.col(f"_latest.{c}").alias(c) for c in cols])
    )


def first_versions(raw: DataFrame, key: str = "comment_id", order: str = "ingested_at") -> DataFrame:
    """One row per key: the one with the smallest ``order`` value."""
    cols = [c for c in raw.columns if c != key]
    first = F.min_by(F.struct(*cols), F.col(order)).alias("_first")
    return raw.groupBy(key).agg(first).select(key, *[F.col(f"_first.{c}").alias(c) for c in cols]).select(*raw.columns)


def merge_latest(current: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Upsert ``arrivals`` into a latest-version table: new ids are inserted,
    newer versions replace older ones and older arrivals are ignored.
    Merging in batches equals one pass over all rows."""
    return latest_versions(current.unionByName(arrivals.select(*current.columns)))


def import_funnel_counts(raw: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Per source table, rows passing each import stage, in one scan."""
    listed = listed_community(F.col("subreddit"), vocab.communities)
    has_keyword = listed & F.col("body").isNotNull() & (F.size("keywords") > 0)
    # flags are computed once per row, then counted per table
    flags = with_keywords(raw, tokenize("body"), vocab.terms).select(
        "source_table",
        listed.alias("listed"),
        has_keyword.alias("keyword"),
        valid_fields().alias("valid"),
    )

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return (
        flags.groupBy("source_table")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            count_if(F.col("listed")).alias("listed_rows"),
            count_if(F.col("keyword")).alias("keyword_rows"),
            count_if(F.col("keyword") & ~F.col("valid")).alias("invalid_rows"),
        )
        .withColumn("kept_rows", F.col("keyword_rows") - F.col("invalid_rows"))
    )


def annotate_comments_with_model(raw: DataFrame, vocab: Vocabulary, model) -> DataFrame:
    """``annotate_comments`` with sentence classes from a fitted Spark ML
    model (reading ``sentence``, writing ``prediction``) instead of the
    lexicon."""
    from langmood.operators.classifier import with_sentence_classes

    kept = importable_rows(raw, vocab).select(
        "comment_id",
        "source_table",
        F.lower("subreddit").alias("subreddit"),
        "author",
        parse_long("created_utc").alias("created_utc"),
        parse_long("score").alias("score"),
        parse_long("gilded").alias("gilded"),
        "keywords",
        "ingested_at",
        "body",
    )
    annotated = with_sentence_classes(kept, model)
    return annotated.select(*[c for c in annotated.columns if c != "ingested_at"], "ingested_at")
