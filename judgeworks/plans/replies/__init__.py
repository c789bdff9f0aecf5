"""Queries that decode logged model replies."""
