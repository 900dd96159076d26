"""Vocabularies: the keyword terms, the kept communities, the language
cohorts and the sentiment lexicon.

Every job takes them as parameters. Usually they are small tables, so
they are read once and inlined into the plan as hash-set literals: each task
then matches tokens against an in-memory set with no join and no shuffle.
Keyword terms above the inline bound (``MAX_INLINE_ENTRIES``), such as names
of products or persons, stay a table and are joined with the tokens instead.
Communities and lexicons above it are refused with a clear error.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Default keyword terms: 40 lower-case programming-language names. Terms are
# matched against single tokens, so "visual basic" can never match.
DEFAULT_LANGUAGES = (
    "ada", "assembly", "bash", "c", "c#", "c++", "clojure", "cobol", "css",
    "elixir", "erlang", "fortran", "go", "groovy", "haskell", "html", "java",
    "javascript", "js", "julia", "kotlin", "lisp", "lua", "matlab",
    "objective-c", "perl", "php", "python", "r", "racket", "ruby", "rust",
    "scala", "scheme", "scratch", "sql", "swift", "ts", "typescript",
    "visual basic",
)

# Default communities kept by the import: 44 lower-case subreddit names.
DEFAULT_COMMUNITIES = (
    "ada", "assembly", "bash", "c_programming", "clojure", "cobol", "coding",
    "compsci", "cpp", "csharp", "css", "elixir", "erlang", "fortran",
    "gamedev", "golang", "groovy", "haskell", "html", "iosprogramming",
    "java", "javascript", "julia", "kotlin", "lisp", "lua", "matlab", "perl",
    "php", "programming", "programminghumor", "python", "racket",
    "rlanguage", "ruby", "rust", "scala", "scheme", "scratch", "sql",
    "swift", "technology", "typescript", "visualbasic",
)

# Default language cohorts for the trend reports.
DEFAULT_COHORTS = {
    "old": ("ada", "assembly", "cobol", "fortran"),
    "std": ("c", "c++", "java", "python"),
    "new": ("go", "kotlin", "rust", "scala", "swift"),
}

# Chart name of each cohort in the trend report.
COHORT_CHARTS = {"old": "old_languages", "std": "std_languages", "new": "new_languages"}

# Tokens that flip the sign of the next token's lexicon weight.
NEGATORS = ("not", "no", "never", "'t")

# Largest vocabulary that is inlined into a plan as a literal set.
MAX_INLINE_ENTRIES = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """Keyword terms, communities, cohorts and lexicon used by one job."""

    #: A one-column DataFrame ``term`` where there are too many to inline.
    terms: tuple[str, ...] | DataFrame = DEFAULT_LANGUAGES
    communities: tuple[str, ...] = DEFAULT_COMMUNITIES
    cohorts: dict[str, tuple[str, ...]] = field(default_factory=lambda: dict(DEFAULT_COHORTS))
    lexicon: dict[str, int] = field(default_factory=dict)

    def cohort_terms(self, cohort: str) -> tuple[str, ...]:
        if cohort not in self.cohorts:
            raise ValueError(f"unknown cohort {cohort!r}; known: {sorted(self.cohorts)}")
        return self.cohorts[cohort]


def collect_bounded(df: DataFrame, limit: int = MAX_INLINE_ENTRIES) -> list:
    """Collect a small table, failing if it holds more than ``limit`` rows.

    Only reading ``limit + 1`` rows keeps the check itself bounded.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"vocabulary table has more than {limit} rows; too large to inline into the plan"
        )
    return rows


def terms_from_table(df: DataFrame, limit: int = MAX_INLINE_ENTRIES) -> tuple[tuple[str, ...] | DataFrame, dict[str, tuple[str, ...]]]:
    """Terms and cohorts from a ``(term, cohort)`` table; cohort may be null.

    More than ``limit`` terms stay a DataFrame; cohorts are always inlined.
    """
    named = df.select("term", "cohort").where("term IS NOT NULL")
    rows = named.limit(limit + 1).collect()
    if len(rows) > limit:
        terms = named.select("term").distinct()
        rows = collect_bounded(named.where("cohort IS NOT NULL"), limit)
    else:
        terms = tuple(sorted({r["term"] for r in rows}))
    cohorts: dict[str, list[str]] = {}
    for r in rows:
        if r["cohort"] is not None:
            cohorts.setdefault(r["cohort"], []).append(r["term"])
    return terms, {k: tuple(sorted(set(v))) for k, v in cohorts.items()}


def communities_from_table(df: DataFrame) -> tuple[str, ...]:
    rows = collect_bounded(df.select("subreddit").where("subreddit IS NOT NULL"))
    return tuple(sorted({r["subreddit"] for r in rows}))


def lexicon_from_table(df: DataFrame) -> dict[str, int]:
    rows = collect_bounded(df.select("word", "weight").where("word IS NOT NULL"))
    return {r["word"]: int(r["weight"] or 0) for r in rows}


def read_vocabulary(
    spark: SparkSession,
    terms_path: str | None = None,
    communities_path: str | None = None,
    lexicon_path: str | None = None,
) -> Vocabulary:
    """Load a vocabulary from Parquet tables; a missing path keeps the default."""
    terms, cohorts = DEFAULT_LANGUAGES, dict(DEFAULT_COHORTS)
    communities = DEFAULT_COMMUNITIES
    lexicon: dict[str, int] = {}
    if terms_path:
        terms, cohorts = terms_from_table(spark.read.parquet(terms_path))
    if communities_path:
        communities = communities_from_table(spark.read.parquet(communities_path))
    if lexicon_path:
        lexicon = lexicon_from_table(spark.read.parquet(lexicon_path))
    return Vocabulary(terms=terms, communities=communities, cohorts=cohorts, lexicon=lexicon)
