"""Row-wise chat model inference on DataFrames.

Model calls are the only step billed per row, and Spark recomputes a lazy transformation on every
action. Run ``with_replies`` inside ``materialize_in_batches``, which evaluates it once and returns
the materialized result.
"""

import logging
import math
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, struct, to_json, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from judgeworks.clients.calling import REPLY_TYPE, ModelCaller, CallPolicy, rest
from judgeworks.clients.protocol import ChatClient
from judgeworks.functions.batched import python_values
from judgeworks.runtime.filesystem import escape_glob
from judgeworks.runtime.scratch import (
    materialize,
    scratch_scope,
    create_scoped_temp_dir,
)
from judgeworks.runtime.shipping import ship_package

log = logging.getLogger(__name__)


class MessageSpec(NamedTuple):
    """The messages to send per row. ``models`` maps each stage's output column to its model.

    Each model and ``system`` can be a string shared by all rows or a column of per-row values.
    """

    models: Mapping[str, str | Column]
    system: str | Column
    user: Column


def materialize_in_batches(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    policy: CallPolicy,
    on_batch_written: Callable[[DataFrame], object] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Eagerly apply a row-wise ``transform`` that calls models and return the materialized result.

    Limiting concurrent calls means running few tasks. Over the full input each task could run for
    days, and a task failure would mean paying for all its calls again. When ``max_workers`` is set,
    rows are therefore processed in batches, and ``on_batch_written`` receives each batch's result
    before the next starts. Each batch is sized from the previous batch's throughput, so the number
    of batches scales with run time rather than row count.
    The result persists after the application exits only if a new ``output_dir`` is given.
    """
    spark = df.sparkSession
    path = output_dir or create_scoped_temp_dir(spark, "replies")
    min_fraction = 1.0
    if policy.max_workers is not None:
        min_fraction = policy.max_workers * policy.records_per_save / max(df.count(), 1)
    read_hash_range = _materialize_by_hash(df) if min_fraction < 1 else lambda *_: df
    batch_index = 0
    progress = 0.0
    batch_fraction = min_fraction
    while progress < 1:
        start_time = time.monotonic()
        batch_path = f"{path}/wave={batch_index}"
        with scratch_scope(spark):
            result = transform(read_hash_range(progress, progress + batch_fraction))
            result.write.parquet(batch_path)
        throughput = batch_fraction / (time.monotonic() - start_time)
        reader = spark.read.schema(result.schema)
        if on_batch_written:
            on_batch_written(reader.parquet(escape_glob(batch_path)))
        batch_index = batch_index + 1
        progress = progress + batch_fraction
        batch_fraction = max(min_fraction, throughput * policy.seconds_per_save)
        log.info("Stored wave %d; %.0f%% done", batch_index, 100 * min(progress, 1))
    return reader.parquet(escape_glob(path), recursiveFileLookup=True)


def _materialize_by_hash(df: DataFrame) -> Callable[[float, float], DataFrame]:
    """Materialize rows sorted by a hash in [0, 1) and return a range reader that can skip files."""
    hash_col = col("_turn")
    row_hash = pmod(xxhash64(to_json(struct("*"))), lit(2**52)) / 2**52
    sorted_df = materialize(df.withColumn("_turn", row_hash).orderBy(hash_col), "waves")
    return lambda start, end: sorted_df.where(
        (hash_col >= start) & (hash_col < end)
    ).drop(hash_col)


def with_replies(
    df: DataFrame, messages: MessageSpec, client: ChatClient, policy: CallPolicy
) -> DataFrame:
    """Lazily add one struct column per model, with the fields of a ``Reply``.

    Rows with a null user message are not sent and get null replies. Only the messages are
    serialized to Python. Workers beyond the cluster's task slots run as threads, since the calls
    are I/O-bound.
    """
    ship_package(df.sparkSession)
    n_tasks, n_threads = df.sparkSession.sparkContext.defaultParallelism, 1
    if policy.max_workers is not None:
        n_threads = math.ceil(policy.max_workers / n_tasks)
        n_tasks = policy.max_workers // n_threads
        df = df.repartition(n_tasks)

    stages = list(messages.models)
    model_columns = map(lit, messages.models.values())
    # Capture a shared system message in the task closure to avoid serializing it with every row.
    shared_system = messages.system if isinstance(messages.system, str) else ""
    system_column = lit("") if isinstance(messages.system, str) else messages.system
    spark_type = DataType.fromDDL(
        ", ".join(f"`{name}` {REPLY_TYPE}" for name in messages.models)
    )
    arrow_type = to_arrow_type(spark_type)

    def call_models(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        caller = ModelCaller(client, policy, n_tasks)

        def process_record(system: str, user: str | None, *models: str) -> tuple | None:
            if user is None:
                return None
            model_stages = zip(models, stages)
            replies = tuple(
                caller.call(model, system or shared_system, user, stage)
                for model, stage in model_stages
            )
            rest(policy.pause_seconds)
            return replies

        def process_chunk(records: list[tuple]) -> list:
            return [process_record(*record) for record in records]

        with ThreadPoolExecutor(n_threads) as pool:
            map_fn = pool.map if n_threads > 1 else map
            for columns in batches:
                records = list(zip(*map(python_values, columns)))
                offsets = range(0, len(records), policy.batch_size)
                results = map_fn(
                    process_chunk, [records[i : i + policy.batch_size] for i in offsets]
                )
                yield pa.array(list(chain.from_iterable(results)), arrow_type)

    call_models_udf = arrow_udf(call_models, spark_type).asNondeterministic()
    replies = call_models_udf(system_column, messages.user, *model_columns)
    return df.withColumn("_replies", replies).select("*", "_replies.*").drop("_replies")
