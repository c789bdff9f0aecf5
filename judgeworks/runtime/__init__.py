"""Cluster runtime utilities: session setup, shared storage and package distribution."""
