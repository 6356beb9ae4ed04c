"""Operators that turn raw text into training data: filtering, deduplication, tokenisation.

Each module holds one operator over any DataFrame with an id and a text column, and one function
of ``(spark, tables_dir)`` that applies it to the whole ``documents`` table. A null text counts as
an empty one everywhere; columns other than the named ones are never read.
"""
