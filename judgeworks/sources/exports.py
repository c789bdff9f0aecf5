"""Round-trippable CSV and JSON exports of verdicts, answers and dead letters.

Exports are partitioned by run or dataset into ``<key>=<value>`` directories. Writes use dynamic
partition overwrite, which replaces only the partitions present in the data. A key with no rows
gets no partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, to_json
from pyspark.sql.types import AtomicType, StructField, StructType

from judgeworks.functions.scores import scores_with_nan_as_null
from judgeworks.runtime.filesystem import escape_glob, glob_paths
from judgeworks.runtime.scratch import materialize
from judgeworks.runtime.session import session_settings

# Escape quotes by doubling them and treat backslashes literally, as spreadsheets and pandas expect.
# An explicit line separator stops the reader from normalising carriage returns inside values.
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# charToEscapeQuoteEscaping defaults to NUL here, which would make the reader drop NUL characters.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "mode": "FAILFAST",
    "charToEscapeQuoteEscaping": '"',
}

# By default, Spark's JSON parser treats strings over 20 million characters as malformed.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}

# Multiline CSV is not splittable on read, so limit the size of each file.
_MAX_ROWS_PER_FILE = 100_000

# For readability, each file is sorted by whichever of these columns are present.
_SORT_COLUMNS = ("record_index", "line", "record_id")

_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def repartition_and_sort(rows: DataFrame, *keys: str) -> DataFrame:
    """Rebalance rows by ``keys`` and sort within partitions for writing.

    The writers do this automatically unless ``arranged=True``. Call it before adding wide derived
    columns to keep them out of the shuffle and sort.
    """
    # Rebalancing produces one file for a small run and splits a large run across many tasks.
    sort_columns = [name for name in _SORT_COLUMNS if name in rows.columns]
    return rows.hint("rebalance", *keys).sortWithinPartitions(*keys, *sort_columns)


def _write_partitioned(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    file_format: str,
    arranged: bool = False,
    **options: object,
) -> None:
    rebalanced = rows if arranged else repartition_and_sort(rows, *keys)
    writer = rebalanced.write.partitionBy(*keys).options(
        partitionOverwriteMode="dynamic", **options
    )
    # Each file has a fixed creation overhead, so spread even tiny runs across tasks.
    with session_settings(rows.sparkSession, {_MIN_PARTITION_SIZE_KEY: 1}):
        writer.save(path, file_format, mode="overwrite")


def _nested_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if not isinstance(field.dataType, AtomicType)]


def write_csv(rows: DataFrame, path: str, *keys: str, arranged: bool = False) -> None:
    """Write CSV with a header, partitioned by ``keys``. Nested columns are serialized as JSON."""
    serialized = rows.withColumns(
        {f.name: to_json(f.name) for f in _nested_fields(rows.schema)}
    )
    _write_partitioned(
        serialized,
        path,
        keys,
        "csv",
        arranged,
        maxRecordsPerFile=_MAX_ROWS_PER_FILE,
        **_CSV_WRITE_OPTIONS,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output, matching the columns of ``schema`` by header name.

    Nested columns are parsed from JSON. CSV cannot distinguish ``''`` from null, so both are read
    as null, as are missing columns. The read fails if the files have mismatched headers.
    """
    if not glob_paths(spark, f"{escape_glob(path)}/*=*"):
        return spark.createDataFrame([], schema)
    raw_df = spark.read.options(**_CSV_READ_OPTIONS, enforceSchema=False).csv(
        escape_glob(path)
    )

    def parse_column(field: StructField) -> Column:
        if field.name not in raw_df.columns:
            return lit(None).cast(field.dataType)
        if field in _nested_fields(schema):
            return from_json(field.name, field.dataType, UNLIMITED_STRING_OPTIONS)
        return col(field.name).cast(field.dataType)

    return raw_df.select(*[parse_column(field).alias(field.name) for field in schema])


def write_json(rows: DataFrame, path: str, *keys: str, arranged: bool = False) -> None:
    """Write JSON Lines, omitting null fields. Unlike a JSON array, this format is splittable."""
    _write_partitioned(rows, path, keys, "json", arranged, ignoreNullFields=True)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_json`` output with the full ``schema``, including all-null columns."""
    reader = spark.read.schema(schema).options(**UNLIMITED_STRING_OPTIONS)
    return reader.json(escape_glob(path), mode="FAILFAST").select(*schema.names)


def write_parquet(rows: DataFrame, path: str, *keys: str) -> None:
    """Write Parquet partitioned by ``keys``."""
    _write_partitioned(rows, path, keys, "parquet")


def clear_stale_run_partitions(
    rows: DataFrame, path: str, runs: DataFrame, file_format: str
) -> None:
    """Truncate the partitions of ``runs`` that have saved data but are absent from ``rows``.

    Dynamic partition overwrite only replaces partitions with new rows, so these would stay stale.
    """
    spark = rows.sparkSession
    if not glob_paths(spark, f"{escape_glob(path)}/run_id=*"):
        return
    existing_df = spark.read.load(escape_glob(path), file_format, rows.schema)
    existing_ids, target_ids, new_ids = (
        df.select("run_id").distinct() for df in (existing_df, runs, rows)
    )
    stale_ids = existing_ids.intersect(target_ids).subtract(new_ids)
    empty_df = rows.drop("run_id").limit(0)
    for (run_id,) in materialize(stale_ids, "stale-runs").toLocalIterator():
        empty_df.write.save(f"{path}/run_id={run_id:d}", file_format, "overwrite")


def write_scores(verdicts: DataFrame, path: str, partition_key: str = "run_id") -> None:
    """Write verdicts as partitioned CSV, with NaN scores as empty fields."""
    write_csv(verdicts.withColumns(scores_with_nan_as_null()), path, partition_key)
