"""Evaluation queries over the warehouse's records and saved answers."""
