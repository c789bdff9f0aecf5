"""Evaluate language-model answers on Spark: generate, judge, save and report."""

__version__ = "0.1.0"
