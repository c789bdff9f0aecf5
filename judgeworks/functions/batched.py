"""Helpers for running scalar Python functions as Arrow-batched UDFs."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from judgeworks.runtime.shipping import ship_package


def python_values(array: pa.Array) -> list:
    """Convert an Arrow array to a list. For strings, converting via NumPy is several times faster."""
    if array.type in (pa.string(), pa.bool_()):
        return array.to_numpy(zero_copy_only=False).tolist()
    return array.to_pylist()


def apply_batched_udf(
    func: Callable, return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` row by row to ``columns``; only those columns are serialized to Python.

    The UDF is marked non-deterministic so that it is evaluated once. Spark would otherwise inline
    it into every downstream filter on one of its fields. Filter the input before this step, not
    after it.
    """
    ship_package(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def convert_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *map(python_values, arrays))), arrow_type)

    return arrow_udf(convert_batch, spark_type).asNondeterministic()(*columns)
