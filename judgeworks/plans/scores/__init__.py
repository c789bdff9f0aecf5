"""Per-run reports on verdicts and rubric marks."""
