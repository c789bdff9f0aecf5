"""Read directories as file streams and start queries with settings tuned for large state."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from judgeworks import schemas
from judgeworks.runtime.session import session_settings

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# State grows with the log, so store it on disk in RocksDB rather than on the executor heap.
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state store options for a streaming query.

    Attributes:
        poll_seconds: Trigger interval in seconds. ``None`` processes the available files and stops.
        state_partitions: Number of state store partitions, fixed when the query first starts.
            ``None`` uses ``spark.sql.shuffle.partitions``.
    """

    poll_seconds: int | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = StreamOptions()


def file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Return a recursive file stream reader limited to ``files_per_batch`` files per trigger."""
    reader = spark.readStream.schema(schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)


def read_table_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a directory of Parquet files using the named schema in ``schemas.TABLE_SCHEMAS``."""
    return file_stream_reader(
        spark, schemas.TABLE_SCHEMAS[table_name], files_per_batch
    ).parquet(path)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a streaming query, checkpointing under ``output_dir``.

    Settings already on the session take precedence over the state store defaults.
    """
    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in _STATE_STORE_DEFAULTS.items()
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = options.state_partitions
    if options.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{options.poll_seconds} seconds")
    with session_settings(spark, settings):
        return writer.option("checkpointLocation", f"{output_dir}/progress").start()
