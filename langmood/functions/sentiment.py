"""Sentiment functions: sentence classes from a lexicon, and the comment-level
fold of sentence classes, as Spark Column expressions.

A sentence class runs from 0 (very negative) to 4 (very positive), 2 being
neutral. Scoring starts at 2, adds each token's lexicon weight (negated when
the previous token of the same sentence is a negator) and clamps to 0..4.
Sentences longer than the token limit are not scored and get 2.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from langmood.functions.text import split_sentences, tokenize_lowered
from langmood.vocabulary import NEGATORS

NEUTRAL = 2
MAX_SENTENCE_TOKENS = 70


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lexicon_weight(token: Column, lexicon: Mapping[str, int]) -> Column:
    """Weight of one token, 0 when absent.

    Words are grouped by weight and each group is tested with ``isin``,
    which Spark evaluates as a hash-set lookup (``InSet``), so the cost per
    token does not grow with the lexicon, only with its distinct weights.
    """
    by_weight: dict[int, list[str]] = {}
    for word, weight in lexicon.items():
        if weight:
            by_weight.setdefault(int(weight), []).append(word)
    if not by_weight:
        return F.lit(0)
    out = None
    for weight, words in sorted(by_weight.items()):
        cond = token.isin(sorted(words))
        out = F.when(cond, F.lit(weight)) if out is None else out.when(cond, F.lit(weight))
    return out.otherwise(F.lit(0))


def token_weight_sum(tokens: Column, lexicon: Mapping[str, int]) -> Column:
    """Sum of lexicon weights of a token array, negation applied.

    ``tokens`` should be a column or lambda variable, not an expression:
    it is referenced once per token.
    """
    negators = list(NEGATORS)
    words = sorted(word for word, weight in lexicon.items() if weight)

    def signed(tok: Column, i: Column) -> Column:
        # element i (1-based) of the array is the token before position i (0-based)
        negated = (i > 0) & F.element_at(tokens, F.greatest(i, F.lit(1))).isin(negators)
        # most tokens have no weight: one lookup settles them
        sign = F.when(negated, F.lit(-1)).otherwise(F.lit(1))
        return F.when(tok.isin(words), sign * lexicon_weight(tok, lexicon)).otherwise(F.lit(0))

    return F.aggregate(F.transform(tokens, signed), F.lit(0), lambda acc, x: acc + x)


def class_of_tokens(
    tokens: Column, lexicon: Mapping[str, int], max_tokens: int = MAX_SENTENCE_TOKENS
) -> Column:
    """Sentence class of one sentence's token array."""
    score = F.lit(NEUTRAL) + token_weight_sum(tokens, lexicon)
    clamped = F.least(F.greatest(score, F.lit(0)), F.lit(4))
    return F.when(F.size(tokens) > max_tokens, F.lit(NEUTRAL)).otherwise(clamped).cast("int")


def sentence_classes(
    body: Column | str, lexicon: Mapping[str, int], max_tokens: int = MAX_SENTENCE_TOKENS
) -> Column:
    """Array with the class of every sentence of a body, in order.

    Each sentence is tokenized once into an array of token arrays; the
    scoring lambda then works on that bound array.
    """
    sentences = split_sentences(F.lower(_col(body)))
    token_lists = F.transform(sentences, lambda s: tokenize_lowered(s))
    return F.transform(token_lists, lambda toks: class_of_tokens(toks, lexicon, max_tokens))


def legacy_comment_sentiment(classes: Column | str, encoded: Column | str) -> Column:
    """The stored layout's comment sentiment: the class sum divided, in
    integers, by the character length of the comma-joined class text; 2 when
    there are no classes. It equals sum / (2n - 1) for n one-digit classes, so
    a multi-sentence comment never rates above neutral. Kept for parity with
    the stored reports; ``mean_comment_sentiment`` is the true mean.
    """
    classes, encoded = _col(classes), _col(encoded)
    total = F.aggregate(classes, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    # double division then a cast truncates toward zero; both operands are
    # small integers, so the quotient is exact enough to truncate correctly
    quotient = (total.cast("double") / F.length(encoded)).cast("int")
    return F.when(F.size(classes) == 0, F.lit(NEUTRAL)).otherwise(quotient)


def mean_comment_sentiment(classes: Column | str) -> Column:
    """The true mean of the sentence classes as a double; 2.0 when none."""
    classes = _col(classes)
    total = F.aggregate(classes, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return F.when(F.size(classes) == 0, F.lit(float(NEUTRAL))).otherwise(
        total.cast("double") / F.size(classes)
    )
