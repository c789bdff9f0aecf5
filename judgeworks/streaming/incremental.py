"""Evaluate records incrementally as files arrive, saving the results of each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, when
from pyspark.sql.streaming import StreamingQuery

from judgeworks import schemas
from judgeworks.clients.setup import EvaluationSetup
from judgeworks.functions.record_lines import decode_record, is_blank
from judgeworks.operators.evaluation import evaluate_records
from judgeworks.runtime.scratch import materialize, scratch_scope
from judgeworks.sources.exports import UNLIMITED_STRING_OPTIONS
from judgeworks.sources.keyed_table import KeyedTable
from judgeworks.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    file_stream_reader,
    start,
)
from judgeworks.vocabulary import DEAD_LETTER_COLUMNS

_ID_SCHEMA = "record_id bigint, dataset_id bigint"


def read_record_stream(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a directory of JSON Lines files, returning each non-blank line as ``raw_line``.

    Records must have a ``record_id``, since line positions are not stable in a growing input.
    """
    lines = file_stream_reader(spark, "raw_line string", files_per_batch).text(
        path, lineSep="\n"
    )
    return lines.filter(~is_blank(col("raw_line")))


def outcomes_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table holding the outcome, calls and batch ID of each evaluated record."""
    schema = f"{_ID_SCHEMA}, {schemas.OUTCOME_SCHEMA}, call_error string, {schemas.CALLS_SCHEMA}, batch_id bigint"
    return KeyedTable(spark, f"{output_dir}/outcomes", schema, ("record_id",))


def start_evaluation(
    records: DataFrame,
    output_dir: str,
    setup: EvaluationSetup,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Evaluate a stream from ``read_record_stream``, upserting results into ``outcomes_table``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            evaluate_batch(batch_df, batch_id, output_dir, setup)

    writer = records.writeStream.foreachBatch(process_batch)
    return start(records.sparkSession, writer, output_dir, options)


def evaluate_batch(
    batch_df: DataFrame, batch_id: int, output_dir: str, setup: EvaluationSetup
) -> None:
    """Evaluate only records without a saved outcome, so a replayed batch repeats no model calls.

    Lines are decoded as in a batch load. Malformed lines and records without a ``record_id`` are
    written to ``rejected``. Outcomes are committed after each evaluation wave, and the batch's dead
    letters are then derived from the committed outcomes.
    """
    table = outcomes_table(batch_df.sparkSession, output_dir)

    def write_batch_partition(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").json(f"{output_dir}/{name}/batch={batch_id}")

    ids = from_json("record.extra", _ID_SCHEMA, UNLIMITED_STRING_OPTIONS).alias("ids")
    decoded = batch_df.withColumn("record", decode_record(col("raw_line"))).select(
        "*", ids
    )
    rejected_line = when(col("ids.record_id").isNull(), col("raw_line"))
    lines = materialize(
        decoded.select("ids.*", "record.*", rejected_line.alias("raw_line")), "lines"
    )
    rejected = lines.filter(col("record_id").isNull()).replace(
        "ok", "no_record_id", "status"
    )
    if not rejected.isEmpty():
        write_batch_partition(rejected.select("status", "raw_line"), "rejected")

    id_columns = ("record_id", "dataset_id")
    records = lines.dropna(subset="record_id").select(
        *id_columns, "messages", "reference_answer"
    )
    evaluate_records(
        materialize(
            table.without_saved_keys(records).dropDuplicates(["record_id"]), "pending"
        ),
        setup,
        keep=id_columns,
        on_stored=lambda outcomes: table.upsert(
            outcomes.withColumn("batch_id", lit(batch_id))
        ),
    )
    dead_letters = (
        table.read_inserted().filter(col("batch_id") == batch_id).dropna(subset="error")
    )
    write_batch_partition(
        dead_letters.select(*id_columns, *DEAD_LETTER_COLUMNS), "bad_responses"
    )
