"""Test warehouse of Parquet tables that can be read as Python rows or queried with DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from judgeworks import schemas


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema of `table_name`. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(schemas.TABLE_SCHEMAS[table_name]))
    )


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


class Warehouse:
    def __init__(self, folder: Path):
        self.dir = str(folder)

    @classmethod
    def write(cls, folder: Path, tables: dict[str, list[dict]]) -> "Warehouse":
        for name in schemas.TABLE_SCHEMAS:
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
            )
        return cls(folder)

    def rows(self, table_name: str) -> list[dict]:
        return pq.read_table(f"{self.dir}/{table_name}.parquet").to_pylist()

    def sql(self, query: str) -> list[dict]:
        with duckdb.connect() as connection:
            for path in Path(self.dir).glob("*.parquet"):
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
            result = connection.sql(query)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]
