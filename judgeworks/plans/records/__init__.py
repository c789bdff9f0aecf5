"""Queries on question records and their files."""
