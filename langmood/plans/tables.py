"""Access to a folder of input tables, one Parquet file or directory each."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from langmood.sources.files import FileSystem
from langmood.sources.raw import scan_export_lines, scan_raw_comments
from langmood.sources.store import read_store_table
from langmood.vocabulary import Vocabulary, read_vocabulary


VOCABULARY_TABLES = ("language_terms", "community_list", "sentiment_lexicon")

# Vocabularies keyed by path, length and modification time of each of their
# files, so a table with any changed file is read again.
_VOCABULARY_CACHE: dict[tuple, Vocabulary] = {}


class Tables:
    """Named tables below ``folder``: ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def raw_comments(self) -> DataFrame:
        return scan_raw_comments(self.spark, self.path("comment_dump"))

    def export_lines(self) -> DataFrame:
        return scan_export_lines(self.spark, self.path("export_lines"))

    def store(self) -> DataFrame:
        return read_store_table(self.spark, self.path("comment_store"))

    def _signature(self, name: str) -> tuple:
        return tuple(FileSystem(self.spark, self.path(name)).list_files(self.path(name)))

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The vocabulary tables, read once per unchanged set of files."""
        key = tuple(self._signature(n) for n in VOCABULARY_TABLES)
        vocab = _VOCABULARY_CACHE.get(key)
        if vocab is None:
            vocab = read_vocabulary(
                self.spark,
                terms_path=self.path("language_terms"),
                communities_path=self.path("community_list"),
                lexicon_path=self.path("sentiment_lexicon"),
            )
            if not isinstance(vocab.terms, DataFrame):  # a DataFrame lives with its session
                _VOCABULARY_CACHE[key] = vocab
        return vocab
