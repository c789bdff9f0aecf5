"""Incrementally maintain a table of the latest verdict for each record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from judgeworks.functions.scores import scores_with_nan_as_null
from judgeworks.operators.joins import join_lookup
from judgeworks.operators.ordering import keep_latest
from judgeworks.sources.exports import write_parquet
from judgeworks.sources.keyed_table import KeyedTable
from judgeworks.vocabulary import QUESTION_KEY

_SCHEMA = """
    dataset_id bigint, record_index bigint, started_at timestamp, run_id bigint, verdict_id bigint,
    best_answer string,
    reference_answer_score double, base_answer_score double, fine_tuned_answer_score double
"""


def get_latest_verdicts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the latest-verdicts table. Recency is by run start time, regardless of load order."""
    return KeyedTable(
        spark,
        f"{output_dir}/latest",
        _SCHEMA,
        key=QUESTION_KEY,
        precedence=("started_at", "run_id", "verdict_id"),
    )


def merge_verdicts(verdicts: DataFrame, runs: DataFrame, output_dir: str) -> None:
    """Upsert a batch of verdicts, which must cover whole runs. Reloading a run is idempotent.

    Verdicts with no record index or an unknown run have no key and are written to ``keyless``.
    """
    table = get_latest_verdicts_table(verdicts.sparkSession, output_dir)
    run_metadata = runs.select("run_id", "dataset_id", "started_at")
    enriched = join_lookup(verdicts, run_metadata, ["run_id"], "verdict_id", "left")
    has_key = col("dataset_id").isNotNull() & col("record_index").isNotNull()
    write_parquet(
        enriched.filter(~has_key).select(verdicts.columns),
        f"{output_dir}/keyless",
        "run_id",
    )
    updates = (
        enriched.filter(has_key)
        .withColumns(scores_with_nan_as_null())
        .select(table.columns)
    )
    table.upsert(keep_latest(updates, table.key, table.precedence))
