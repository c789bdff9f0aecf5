"""Summaries, reconciliation and exports of saved runs."""
