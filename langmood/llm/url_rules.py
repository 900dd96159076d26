"""Allow or block pages by their URL, with fixed and with mined rules.

Fixed rules name a host and a path prefix; the longest that fits decides.
For other pages, association rules decide: FP-growth finds combinations of
URL tokens that are frequent among labelled pages, and those whose pages are
mostly bad become rules. They are kept in an inverted index under their
rarest token, so a page is only compared with rules that it may fit.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from langmood.llm.expressions import let, stored

#: (verdict, host, path prefix)
FIXED_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Share of the labelled pages that a combination needs; at most
#: tokens per URL / share tokens are frequent, however many pages there are.
MIN_SUPPORT = 0.001
#: Share of a rule's pages that must be bad, by Wilson's lower bound at
#: ``DEVIATIONS`` standard deviations.
MIN_CONFIDENCE = 0.5
DEVIATIONS = 2.0
_BAD = " bad"  # no token holds a space


def url_parts(url: Column) -> Column:
    """Struct of ``host`` (A-Z lower-cased) and ``path``; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    host = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.struct(host.alias("host"), part(2).alias("path"))


def fixed_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = FIXED_RULES) -> Column:
    """Struct of the longest fitting ``rule`` and its ``verdict``, or nulls."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: the host's labels and their parts, and the path's words."""
    labels = F.filter(F.split(host, r"\."), lambda x: x != "")
    parts = F.filter(F.split(host, r"[.-]"), lambda x: x != "")
    steps = F.transform(F.filter(F.split(F.lower(path), r"[^\p{L}]+"), lambda x: x != ""), lambda x: F.concat(F.lit("/"), x))
    return F.array_distinct(F.concat(labels, parts, steps))


def _sure(share: Column, pages: Column, min_confidence: float) -> Column:
    """Whether Wilson's lower bound of a share of ``pages`` reaches the confidence."""
    spread = DEVIATIONS**2 / pages
    return (share + spread / 2 - F.sqrt(spread * (share * (1 - share) + spread / 4))) / (1 + spread) >= min_confidence


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (``tokens``, ``anchor``, ``confidence``, ``support``) for bad pages.

    ``labelled`` has ``tokens`` and a boolean ``bad``. A rule fits pages that
    have a token of each list in ``tokens``: tokens that always occur together
    are alternatives in one list, since either tells the same. A list that is
    a rule by itself is in no longer one, which would fit no further page.
    So a template with many tokens gives one rule, not one for each
    combination. There is a row for each alternative of the rule's rarest
    list, as ``anchor``.
    """
    spark, schema = labelled.sparkSession, "tokens array<array<string>>, anchor string, confidence double, support double"
    labelled = stored(labelled.withColumn("page", F.monotonically_increasing_id()), "labelled-urls")
    total = labelled.count()
    if not total:
        return spark.createDataFrame([], schema)
    enough = max(1, math.ceil(min_support * total))
    found = labelled.select("page", "bad", F.explode(F.array_distinct("tokens")).alias("token"))
    # tokens of the same pages have the same sums
    sums = [F.sum(F.xxhash64(F.lit(seed), "page").cast("decimal(20,0)")).alias(f"pages{seed}") for seed in (1, 2)]
    counts = found.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("n_bad"), *sums).where(F.col("n_bad") >= enough)
    lists = counts.groupBy("n", "n_bad", "pages1", "pages2").agg(F.array_sort(F.collect_list("token")).alias("alike"))
    share = F.col("n_bad") / F.col("n")
    lists = stored(lists.select("alike", F.col("alike")[0].alias("item"), "n", share.alias("confidence"), (F.col("n_bad") / total).alias("support"), _sure(share, F.col("n"), min_confidence).alias("alone")), "url-tokens")
    rules = lists.where("alone").select(F.array("alike").alias("tokens"), F.explode("alike").alias("anchor"), "confidence", "support")

    open_lists = lists.where("not alone").select("item", "alike", "n")
    baskets = found.join(open_lists.select("item"), F.col("token") == F.col("item")).groupBy("page").agg(F.collect_set("item").alias("items"), F.max("bad").alias("bad"))
    baskets = stored(baskets.select(F.when(F.col("bad"), F.array_append("items", F.lit(_BAD))).otherwise(F.col("items")).alias("items")), "url-baskets")
    left = baskets.count()
    if left < enough:
        return rules
    # half a page less, so that rounding doesn't ask for one more
    model = FPGrowth(itemsCol="items", minSupport=(enough - 0.5) / left, minConfidence=min_confidence).fit(baskets)
    pages = F.col("support") * left / F.col("confidence")
    longer = model.associationRules.where((F.col("consequent")[0] == _BAD) & _sure(F.col("confidence"), pages, min_confidence))
    longer = longer.select(F.col("antecedent").alias("rule"), "confidence", (F.col("support") * left / total).alias("support"), F.explode("antecedent").alias("item"))
    longer = longer.join(open_lists, "item").groupBy("rule", "confidence", "support").agg(F.collect_list("alike").alias("tokens"), F.min(F.struct("n", "alike"))["alike"].alias("rarest"))
    return rules.unionByName(longer.select("tokens", F.explode("rarest").alias("anchor"), "confidence", "support"))


def blocked_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct ``key`` of the pages (``key``, ``tokens``) that some rule fits."""
    postings = pages.select("key", F.col("tokens").alias("own"), F.explode("tokens").alias("anchor"))
    return postings.join(rules, "anchor").where(F.forall("tokens", lambda alike: F.arrays_overlap(alike, F.col("own")))).select("key").distinct()


def judge_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``labels`` rates pages by id (``doc_id``): bad is of low quality or toxic.
    Every repeated row gives a row. A null URL, or one without ``://``, has an
    empty host and path, fits no rule and is allowed.
    """
    parts = F.explode(F.array(url_parts(F.col("url").cast("string")))).alias("parts")
    pages = pages.select("page_id", parts).select("page_id", "parts.*")
    judged = pages.select("*", let(fixed_rule(F.col("host"), F.col("path")), lambda r: r).alias("fixed"))
    tokens = url_tokens(F.col("host"), F.col("path"))
    bad = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")).where("bad is not null")
    labelled = pages.join(bad, pages["page_id"] == bad["doc_id"]).select(tokens.alias("tokens"), "bad")
    rules = stored(mine_rules(labelled), "url-rules")
    # pages of one host and path share their answer
    open_pages = judged.where("fixed is null").select("host", "path").distinct().select(F.struct("host", "path").alias("key"), tokens.alias("tokens"))
    blocked = blocked_pages(open_pages, rules).select("key.host", "key.path", F.lit("block").alias("mined"))
    verdict = F.coalesce("fixed.verdict", "mined", F.lit("allow"))
    return judged.join(blocked, ["host", "path"], "left").select("page_id", "host", "path", "fixed.rule", F.when(F.col("fixed").isNull(), verdict).otherwise(F.col("fixed.verdict")).alias("verdict"))


def corpus_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for all pages."""
    return judge_pages(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("pages", "labels")))
