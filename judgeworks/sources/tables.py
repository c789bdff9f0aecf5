"""Read and write the evaluation warehouse, a directory of ``<name>.parquet`` tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from judgeworks import schemas
from judgeworks.runtime.filesystem import escape_glob
from judgeworks.runtime.tasks import run_together
from judgeworks.sources.exports import clear_stale_run_partitions, write_parquet


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a warehouse table."""
    return f"{data_dir}/{name}.parquet"


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select, order and cast columns to match the named schema in ``schemas.TABLE_SCHEMAS``."""
    return df.to(StructType.fromDDL(schemas.TABLE_SCHEMAS[name]))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema from ``schemas.TABLE_SCHEMAS``."""
    schema = StructType.fromDDL(schemas.TABLE_SCHEMAS[name])
    df = spark.read.schema(schema).parquet(escape_glob(table_path(data_dir, name)))
    # Restore the column order: Spark puts the partition column last in tables partitioned by run.
    return df.selectExpr(schema.names)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def overwrite_runs(data_dir: str, runs: DataFrame, **tables: DataFrame) -> None:
    """Overwrite the partitions for ``runs`` in each named table, preserving other runs.

    A run's existing rows are removed even if it has no new rows.
    """

    def overwrite_partitions(name: str, df: DataFrame) -> None:
        table = conform_to_schema(df, name)
        path = table_path(data_dir, name)
        clear_stale_run_partitions(table, path, runs, "parquet")
        write_parquet(table, path, "run_id")

    run_together(
        runs.sparkSession,
        (partial(overwrite_partitions, *table) for table in tables.items()),
    )
