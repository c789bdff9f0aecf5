"""Cross-run reports on deployments, topics and judge quality."""
