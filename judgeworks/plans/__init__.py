"""Named queries over the evaluation warehouse.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files also
accept an ``output_dir``, which defaults to a new directory in shared storage.

Most queries have a ``.sql`` file of the same name with a reference implementation in plain DuckDB
SQL. The tests compare each query's output against that reference.
"""
