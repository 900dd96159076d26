"""Preparing text corpora for language-model training.

Every module holds one operator and its query function taking
``(spark, tables_dir)``; ``words`` and ``tokens`` hold what several share.
"""
