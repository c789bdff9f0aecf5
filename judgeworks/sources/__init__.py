"""Readers and writers for tables, record files, result directories and keyed tables."""
