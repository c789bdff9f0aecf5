"""Operators that turn a raw text corpus into training data: filter, deduplicate, shard and pack.

Each operator reads only the columns it specifies, so other columns may have any name. Nothing
else in the library depends on this package.
"""
