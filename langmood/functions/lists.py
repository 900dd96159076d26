"""Conversion between typed lists and the stored comma-joined layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_list(values: Column | str) -> Column:
    """Join an array with ',' and no spaces; an empty array gives ''."""
    return F.array_join(_col(values).cast("array<string>"), ",")


def decode_strings(text: Column | str) -> Column:
    """Split a comma-joined text into strings; '' gives an empty array."""
    text = _col(text)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ",", -1))


def decode_ints(text: Column | str) -> Column:
    """Split a comma-joined text of integers; '' gives an empty array.

    A piece that is not an integer decodes to null rather than failing the
    task, so a malformed stored row can be found and reported.
    """
    return F.transform(decode_strings(text), lambda p: p.try_cast("int"))
