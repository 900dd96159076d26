"""Find names from a list of any size in comments.

The list stays a table. A Bloom filter of its names, a few bits each, goes to
every task and drops the tokens that cannot be a name before anything is
shuffled. What is left is joined with the list. Tokens that hold a noticeable
share of all are looked up within the tasks, since there can only be a few of
them; so a name that everybody mentions does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from langmood.functions.lists import encode_list
from langmood.functions.numbers import parse_long
from langmood.functions.sentiment import class_of_tokens, legacy_comment_sentiment
from langmood.functions.text import tokenize
from langmood.operators.ingest import listed_community, valid_fields, with_sentence_tokens
from langmood.operators.sentences import KEY, distinct_bodies
from langmood.sources.staging import staged
from langmood.vocabulary import Vocabulary

#: Filter bits for each name; two of them are set.
BITS_PER_NAME = 16
#: The filter stops growing at 16 MB. Longer lists let more tokens through, which the join drops.
MOST_BITS = 1 << 27
#: A token that makes up more than one in so many is looked up without a shuffle.
HOT_SHARE = 1000


def _bit_positions(name: Column, bits: int) -> list[Column]:
    hashed = F.xxhash64(name)
    return [hashed.bitwiseAND(F.lit(bits - 1)), F.shiftright(hashed, 32).bitwiseAND(F.lit(bits - 1))]


def may_be_listed(token: Column, names: DataFrame, count: int) -> Column:
    """Whether a token can be one of ``count`` names (``name``): never false for those that are."""
    bits = min(MOST_BITS, 1 << max(6, (BITS_PER_NAME * count).bit_length()))
    word = lambda position: F.shiftright(position, 6).cast("int")
    bit = lambda position: position.bitwiseAND(F.lit(63)).cast("int")
    at = F.explode(F.array(*_bit_positions(F.col("name"), bits)))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col("at")))
    set_bits = names.select(at.alias("at")).groupBy(word(F.col("at")).alias("word")).agg(F.bit_or(mask).alias("bits"))
    words = names.sparkSession.range(bits // 64).select(F.col("id").cast("int").alias("word")).join(set_bits, "word", "left")
    in_order = F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    table = words.agg(in_order["bits"].alias("bits")).scalar()
    first, second = (F.getbit(F.get(table, word(p)), bit(p)) == 1 for p in _bit_positions(token, bits))
    return first & second


def join_names(tokens: DataFrame, names: DataFrame) -> DataFrame:
    """Inner join of a stored table with a list of unique names, on ``name``."""
    counts = tokens.groupBy("name").count()
    frequent = [r["name"] for r in counts.where(F.col("count") * HOT_SHARE > tokens.count()).select("name").collect()]  # fewer than HOT_SHARE
    is_frequent = F.col("name").isin(frequent) if frequent else F.lit(False)
    within_tasks = tokens.where(is_frequent).join(F.broadcast(names.where(is_frequent)), "name")
    return within_tasks.unionByName(tokens.where(~is_frequent).join(names, "name"))


def annotate_comments_with_names(raw: DataFrame, names: DataFrame, vocab: Vocabulary) -> DataFrame:
    """``annotate_comments`` for a table of names (``name``) of any size.

    A name is found where a lower-cased token equals it. Only its possible
    mentions are shuffled, with the comment's fields but without its text.
    """
    names = names.select("name").where("name IS NOT NULL").distinct()
    kept = raw.where(listed_community(F.col("subreddit"), vocab.communities) & F.col("body").isNotNull() & valid_fields())
    fields = [
        "comment_id",
        "source_table",
        F.lower("subreddit").alias("subreddit"),
        "author",
        *[parse_long(c).alias(c) for c in ("created_utc", "score", "gilded")],
        F.transform("_toks", lambda toks: class_of_tokens(toks, vocab.lexicon)).alias("sentence_classes"),
        "ingested_at",
        F.monotonically_increasing_id().alias("row"),  # tells repeated rows apart
    ]
    # numbered in a step of its own: next to the explode, each token would get its own number
    comments = with_sentence_tokens(kept).select(*fields, F.flatten("_toks").alias("tokens"))
    tokens = comments.select(*comments.columns[:-1], F.posexplode("tokens").alias("at", "name"))
    possible = staged(tokens.where(may_be_listed(F.col("name"), names, names.count())), "possible-names")
    found = join_names(possible, names)
    same_row = [c for c in possible.columns if c not in ("at", "name")]
    comments = found.groupBy(*same_row).agg(F.sort_array(F.collect_list(F.struct("at", "name")))["name"].alias("keywords"))
    return comments.select(*same_row[:7], "keywords", "sentence_classes", "ingested_at")


def name_stats(annotated: DataFrame, names: DataFrame) -> DataFrame:
    """Mentions, comments and mean legacy sentiment of each name found; ``kind`` is copied from the list."""
    sentiment = legacy_comment_sentiment("sentence_classes", encode_list("sentence_classes"))
    mentions = annotated.select(F.posexplode("keywords").alias("at", "name"), "keywords", sentiment.alias("sentiment"))
    first = F.array_position("keywords", F.col("name")) == F.col("at") + 1  # counts each comment once
    counted = mentions.select("name", first.cast("long").alias("first"), "sentiment").groupBy("name").agg(
        F.count(F.lit(1)).alias("mentions"), F.sum("first").alias("comments"), F.avg("sentiment").alias("avg_sentiment")
    )
    kinds = names.groupBy("name").agg(F.min("kind").alias("kind"))
    return counted.join(kinds, "name").select("name", "kind", "mentions", "comments", "avg_sentiment")


def tag_names(raw: DataFrame, names: DataFrame) -> DataFrame:
    """Where names (``name``, ``kind``), also of several words, stand in each body.

    Names and bodies are cut into the same tokens. From the first token on,
    the longest name that starts there is taken and the search goes on behind
    it, so matches never overlap. Of names with equal tokens, the first in
    code-point order counts. The work grows with the number of different name
    lengths, not with the number of names.
    """
    spelled = names.where("name IS NOT NULL").select(tokenize("name").alias("tokens"), F.struct("name", "kind").alias("entry")).where(F.size("tokens") > 0)
    listed = spelled.groupBy(F.array_join("tokens", " ").alias("name")).agg(F.min("entry").alias("entry"))
    lengths = sorted(r[0] for r in spelled.select(F.size("tokens")).distinct().collect())

    def runs(n: int) -> Column:
        run = lambda at: F.struct(at.alias("at"), F.lit(n).alias("n"), F.array_join(F.slice("tokens", at + 1, n), " ").alias("name"))
        return F.when(F.size("tokens") >= n, F.transform(F.sequence(F.lit(0), F.size("tokens") - n), run)).otherwise(no_run)

    no_run = F.array().cast("array<struct<at:int,n:int,name:string>>")
    all_runs = F.flatten(F.array(no_run, *map(runs, lengths)))
    bodies = distinct_bodies(raw).select(*KEY, tokenize("body").alias("tokens"))
    windows = bodies.select(*KEY, F.inline(all_runs))
    possible = staged(windows.where(may_be_listed(F.col("name"), listed, listed.count())), "possible-names")
    found = join_names(possible, listed)

    match = F.struct("at", (-F.col("n")).alias("longest_first"), "n", "entry")
    per_body = found.groupBy(*KEY).agg(F.sort_array(F.collect_list(match)).alias("matches"))
    kept_type = per_body.schema["matches"].dataType.simpleString()
    start = F.struct(F.lit(0).alias("end"), F.array().cast(kept_type).alias("kept"))
    take = lambda state, m: F.when(m["at"] >= state["end"], F.struct((m["at"] + m["n"]).alias("end"), F.concat(state["kept"], F.array(m)).alias("kept"))).otherwise(state)
    chosen = per_body.select(*KEY, F.explode(F.aggregate("matches", start, take, lambda state: state["kept"])).alias("m"))
    return chosen.select(*KEY, F.col("m.at").alias("position"), F.col("m.n").alias("n_tokens"), "m.entry.name", "m.entry.kind")
