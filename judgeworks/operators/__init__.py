"""Table operators: DataFrame-to-DataFrame functions that can be chained with ``transform``.

No operator assumes that a run, a dataset or a deployment fits in a single task. Reports take a
``by`` argument with the grouping columns, which defaults to the run key.
"""
