"""Strict parsing of numbers that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional '-' and ASCII digits only: no sign '+', spaces, decimals or
# exponents. \A and \z anchor at the true ends (Java's '$' would also match
# before a trailing newline).
INTEGER_TEXT_PATTERN = r"\A-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(text: Column | str) -> Column:
    """The text as a bigint when it is a plain integer within 64-bit range,
    else null ('12.0', '1e3', '', 'x', ' 5' and overflow all give null)."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_TEXT_PATTERN), text.try_cast("bigint"))


def is_long_text(text: Column | str) -> Column:
    """True when ``parse_long`` gives a value; null text gives False."""
    return parse_long(text).isNotNull()
