"""Intermediate tables in the cluster's shared checkpoint directory.

Unlike cached data, a table written to storage survives executor loss. This matters most for model
replies, which cost money to recompute and are non-deterministic.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from judgeworks.runtime.filesystem import resolve

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the folder named in ``spark.checkpoint.dir``.

    Only a local session may go without it; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="judgeworks-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared storage, without creating it."""
    return f"{get_scratch_root(spark)}/judgeworks/{prefix}-{uuid.uuid4().hex}"


def create_scoped_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Return a temporary directory path tied to the enclosing ``scratch_scope``.

    Outside a scope, the directory is deleted when the application exits.
    """
    scope_dir = _scope.get()
    if scope_dir:
        return f"{scope_dir}/{prefix}-{uuid.uuid4().hex}"
    return create_app_temp_dir(spark, prefix)


def create_app_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory that is deleted when the application exits."""
    path = new_scratch_path(spark, prefix)
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside the block when it exits.

    Long-running jobs need this because they cannot rely on cleanup at application exit.
    """
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, hadoop_path = resolve(spark, scope_dir)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Eagerly write ``df`` to temporary Parquet files and return a DataFrame backed by them."""
    spark = df.sparkSession
    path = f"{create_scoped_temp_dir(spark, prefix)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
