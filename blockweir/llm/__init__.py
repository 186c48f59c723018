"""Operators that turn crawled pages and documents into training data for language models.

Each operator takes and returns DataFrames. ``queries`` applies them to a folder of tables. Nothing else in
the library depends on this package.
"""
