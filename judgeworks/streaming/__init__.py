"""Structured Streaming jobs that monitor a running evaluation.

Each ``start_*`` function takes a streaming DataFrame and an output directory, and returns the
running query. Restarting with the same directory resumes from the checkpoint. Late rows are never
dropped unless the caller sets a lateness threshold.
"""
