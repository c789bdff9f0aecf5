"""Statistical models fitted to verdicts.

Spark reduces the verdicts to sufficient statistics whose size depends on the number of deployments,
criteria or features, never on the row count. Only these statistics are passed to numerical solvers.
"""
