"""Helpers to compare a DataFrame with reference SQL run by DuckDB."""
