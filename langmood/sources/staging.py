"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from langmood.session import run_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table and read it again, so that several steps can use it and
    none of them repeats the work, also after an executor is lost."""
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
