"""Text functions: tokens, keywords and sentences, as Spark Column expressions.

All of them compile to JVM regular-expression and higher-order-function
expressions, so they run inside the executors with no Python round trip.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token pattern, tried left to right at each position: "c#"/"f#", "c++", a
# run of letters/digits joined by single '-', '.' or '_' (kept whole, so
# "objective-c" and "node.js" are one token), an apostrophe suffix such as
# "'t", or any single character that is neither whitespace nor a letter or
# digit. The possessive "*+" takes the longest run without backtracking,
# which keeps very long hyphenated runs from exhausting the regex stack.
TOKEN_PATTERN = r"[cf]#|c\+\+|[\p{L}\p{N}]+(?:[-._][\p{L}\p{N}]+)*+|'\p{L}+|[^ \t\n\r\f\p{L}\p{N}]"

# A sentence ends at a run of whitespace that directly follows '.', '!' or
# '?'; the run itself is dropped.
SENTENCE_BREAK_PATTERN = r"(?<=[.!?])[ \t\n\r\f\u000B]+"

# A piece holding nothing but those whitespace characters is not a sentence.
BLANK_PATTERN = r"\A[ \t\n\r\f\u000B]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """Ordered lower-case tokens of a text; an empty text gives an empty array."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def tokenize_lowered(lowered: Column) -> Column:
    """Tokens of a text that is already lower-cased."""
    return F.regexp_extract_all(lowered, F.lit(TOKEN_PATTERN), 0)


def keep_terms(tokens: Column | str, terms: Iterable[str]) -> Column:
    """Tokens equal to a vocabulary term, in order and with repeats.

    ``isin`` on a literal list becomes a hash-set lookup (``InSet``).
    """
    term_list = sorted(set(terms))
    if not term_list:
        return F.filter(_col(tokens), lambda t: F.lit(False))
    return F.filter(_col(tokens), lambda t: t.isin(term_list))


def extract_keywords(text: Column | str, terms: Iterable[str]) -> Column:
    """Keyword terms mentioned in a text, in order and with repeats."""
    return keep_terms(tokenize(text), terms)


def split_sentences(text: Column | str) -> Column:
    """Ordered sentences of a text, exact text kept, blank pieces dropped."""
    pieces = F.split(_col(text), SENTENCE_BREAK_PATTERN, -1)
    return F.filter(pieces, lambda p: ~p.rlike(BLANK_PATTERN))
