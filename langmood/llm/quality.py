"""Quality rules whose strictness follows the host a document comes from.

Some rules reject a document outright. The others only count failures. Per
host, the share of documents that fail any rule is shrunk toward the corpus by a beta
prior fitted to all hosts, and that rate sets how many failures the host's
documents may have. A document without failures stays whatever its host is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from langmood.llm.expressions import SPACES, WORD, let, stored

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
#: Counted failures: symbols per word, and repeated lines among lines.
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUP_LINE_SHARE = 0.3
#: Shrunken failure rate below which one failure is forgiven.
TRUSTED_RATE = 0.01
#: Parts into which each host's documents are dealt when verdicts are joined.
_SALTS = 16


def _covered_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs twice or more."""

    def repeated(ordered: Column) -> Column:
        def same(i: Column, j: Column) -> Column:
            return F.coalesce(F.get(ordered, i)["hash"] == F.get(ordered, j)["hash"], F.lit(False))

        at = F.filter(F.transform(ordered, lambda w, i: F.when(same(i, i - 1) | same(i, i + 1), w["at"])), lambda p: p.isNotNull())
        gaps = lambda at: F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
        return F.aggregate(let(F.array_sort(at), gaps), F.lit(0), lambda total, gap: total + gap)

    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(ordered, repeated)).otherwise(0)


def _repeat_words(words: Column) -> Column:
    def windows(hashes: Column) -> Column:
        window = lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW_WORDS)))
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW_WORDS), window)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW_WORDS, let(let(hashes, windows), _covered_words)).otherwise(0)


def text_measures(text: Column) -> Column:
    """Struct of the counts that the rules use, over the whole text.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, of
    ``#*$%&|<>``; ``n_lines`` with a word, ``n_dup_lines`` of them equal to an
    earlier one; ``n_repeat_words`` in 8-word windows found twice or more.
    Null text counts as empty.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    measures = lambda words, lines: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, SPACES, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeat_words(words).cast("long").alias("n_repeat_words"),
    )
    return let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: let(lines, lambda found: measures(words, found)))


def host_verdicts(measured: DataFrame) -> DataFrame:
    """How many failures (``tolerated``) each host's documents may have.

    The prior's mean and strength come from all hosts by the method of
    moments, each host weighted by its documents.
    """
    hosts = measured.groupBy("host").agg(F.count("*").alias("n"), F.sum(((F.col("failures") > 0) | F.col("base_failed")).cast("long")).alias("bad"))
    total = F.sum("n")
    mean = F.sum("bad") / total
    spread = F.sum(F.col("bad") * F.col("bad") / F.col("n")) / total - mean * mean
    prior = hosts.agg(mean.alias("mean"), F.greatest(spread, F.lit(1e-6)).alias("spread"))
    strength = F.greatest(F.col("mean") * (1 - F.col("mean")) / F.col("spread") - 1, F.lit(1.0))
    # the prior is one row
    rated = hosts.join(F.broadcast(prior), F.lit(True)).withColumn("strength", strength)
    rate = (F.col("bad") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))
    tolerated = F.when(rate < TRUSTED_RATE, 1).otherwise(0)
    return rated.select("host", rate.alias("host_rate"), tolerated.alias("tolerated"))


def judge(docs: DataFrame, carry: list[str], host: str = "source") -> DataFrame:
    """Every row's ``carry`` columns (struct ``row``), ``measures`` and verdict.

    ``base_failed``: under 20 words, or over 30% of them in repeated windows.
    ``kept``: not that, and no more failures than its host may have. Rows
    without a host share one. An empty table gives no rows.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in carry)) if carry else F.struct(F.lit(0).alias("none"))
    measured = docs.select(row.alias("row"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.explode(F.array(text_measures(F.col("text")))).alias("measures"))
    m = F.col("measures")
    failures = (m["n_symbols"] > MAX_SYMBOLS_PER_WORD * m["n_words"]).cast("int") + (m["n_dup_lines"] > MAX_DUP_LINE_SHARE * m["n_lines"]).cast("int")
    base = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    measured = stored(measured.withColumns({"failures": failures, "base_failed": base, "salt": F.pmod(F.xxhash64("row"), F.lit(_SALTS))}), "quality")
    verdicts = host_verdicts(measured).withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SALTS - 1).cast("long"))))
    judged = measured.join(verdicts, ["host", "salt"])
    return judged.select("row", "measures", "host_rate", "base_failed", (~F.col("base_failed") & (F.col("failures") <= F.col("tolerated"))).alias("kept"))


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that the rules keep, all columns unchanged."""
    return judge(docs, docs.columns, host).where("kept").select("row.*")


def corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge(spark.read.parquet(f"{tables_dir}/documents.parquet"), ["doc_id"])
    measures = [f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("row.doc_id", *measures, "base_failed", "kept", "host_rate")
