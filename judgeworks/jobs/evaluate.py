"""End-to-end evaluation: read records, query both models, judge the answers and save results."""

import logging
import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    struct,
    to_json,
    xxhash64,
)

from judgeworks import schemas
from judgeworks.clients.prompts import JSON_SUFFIX
from judgeworks.clients.setup import EvaluationSetup
from judgeworks.functions.scores import score, short_name
from judgeworks.jobs.results import outcome_count_aggregates, result_files
from judgeworks.jobs.run_tables import write_run_tables
from judgeworks.operators.charts import evaluation_charts
from judgeworks.operators.evaluation import evaluate_records, with_shared_prompt
from judgeworks.operators.records import index_records, limit_records, prepare_records
from judgeworks.operators.saved_runs import with_summary_rates
from judgeworks.runtime.scratch import materialize
from judgeworks.sources.keyed_table import KeyedTable
from judgeworks.sources.record_files import read_record_files
from judgeworks.sources.result_folders import write_result_folders
from judgeworks.vocabulary import (
    ANSWERS_FILE,
    CANDIDATES,
    DEPLOYMENT_COLUMNS,
    SCORES_FILE,
)

log = logging.getLogger(__name__)

CHARTS_FILE = "chart_data.csv"
TABLES_FOLDER = "_tables"

_CHECKPOINT_SCHEMA = f"""
    dataset string, record_index bigint, fingerprint bigint, {schemas.OUTCOME_SCHEMA}, {schemas.CALLS_SCHEMA}
"""


class Evaluation(NamedTuple):
    """Per-record ``outcomes`` and a per-dataset ``summary``. Reading them makes no model calls."""

    outcomes: DataFrame
    summary: DataFrame


def evaluate_files(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    setup: EvaluationSetup,
    max_records: int | None = None,
    shared_prompt_suffix: str | None = None,
    resume: bool = False,
) -> Evaluation:
    """Evaluate JSON Lines records and write one result folder per dataset under ``output_dir``.

    The input is validated first, so an invalid line fails the job before any billable model call.
    The call log and results are also written as warehouse tables in ``TABLES_FOLDER``, with one
    run per dataset.

    Args:
        setup: The models and prompts. Worker count and batch size are set in its ``policy``.
        max_records: Per-dataset record limit; see ``limit_records``.
        shared_prompt_suffix: If set, the setup's system message is replaced by the instruction of
            each dataset's first record followed by this suffix.
        resume: Reuse the ``ok`` outcomes in ``output_dir`` whose record, models and prompts are
            unchanged, and evaluate only the remaining records.
    """
    lines = read_record_files(spark, input_path, strict=True)
    records = lines.drop("status", "raw_line").withColumnRenamed("file_name", "dataset")
    selected = limit_records(records, max_records, ["dataset"])
    system_prompt = None
    if shared_prompt_suffix is not None:
        selected = with_shared_prompt(
            selected, shared_prompt_suffix, "dataset", "record_index", setup.markers
        )
        system_prompt = col("system_prompt")

    start_time = time.monotonic()
    outcomes = _evaluate_with_checkpoints(
        selected, f"{output_dir}/_outcomes", setup, system_prompt, resume
    )
    summary = _summarise_outcomes(outcomes, time.monotonic() - start_time)

    files = result_files(outcomes, "dataset", records.columns, setup.markers)
    files[CHARTS_FILE] = evaluation_charts(files[SCORES_FILE], ["dataset"])
    write_result_folders(output_dir, "dataset", summary, files)
    _save_tables(outcomes, f"{output_dir}/{TABLES_FOLDER}", setup, max_records)
    log.info("Results saved to %s", output_dir)
    return Evaluation(outcomes, summary)


def _evaluate_with_checkpoints(
    records: DataFrame,
    table_dir: str,
    setup: EvaluationSetup,
    system_prompt: Column | None,
    resume: bool,
) -> DataFrame:
    """Evaluate records, checkpointing each batch of outcomes so an interrupted job can resume."""
    table = KeyedTable(
        records.sparkSession, table_dir, _CHECKPOINT_SCHEMA, ("dataset", "record_index")
    )
    prompt = setup.answer_prompt if system_prompt is None else system_prompt
    request_config = (
        setup.ft_model,
        setup.base_model,
        setup.judge,
        prompt,
        setup.judge_prompt,
    )
    content = to_json(struct("messages", "reference_answer"))
    fingerprint = xxhash64(content, *map(lit, (*request_config, repr(setup.markers))))
    records = records.withColumn("fingerprint", fingerprint)

    if not resume:
        return evaluate_records(records, setup, system_prompt, on_stored=table.upsert)

    checkpoint = table.read()
    ok_keys = checkpoint.filter(col("status") == "ok").select(*table.key, "fingerprint")
    prior_calls = checkpoint.select(*table.key, col("calls").alias("earlier_calls"))
    pending = records.join(ok_keys, ok_keys.columns, "left_anti").join(
        prior_calls, list(table.key), "left"
    )

    def merge_call_history(df: DataFrame) -> DataFrame:
        calls = concat(coalesce("earlier_calls", array()), "calls")
        return df.withColumn("calls", calls).drop("earlier_calls")

    new_outcomes = evaluate_records(
        pending,
        setup,
        system_prompt,
        on_stored=lambda batch: table.upsert(merge_call_history(batch)),
    )
    reused_outcomes = records.join(
        checkpoint.filter(col("status") == "ok"), ok_keys.columns
    )
    merged = merge_call_history(new_outcomes).unionByName(
        reused_outcomes, allowMissingColumns=True
    )
    return materialize(merged.fillna(0, ["n_calls", "n_failed_calls"]), "outcomes")


def _save_tables(
    outcomes: DataFrame, data_dir: str, setup: EvaluationSetup, max_records: int | None
) -> None:
    """Write the warehouse tables.

    IDs are hashes of the dataset and model names, so evaluating different models on the same
    datasets creates new runs.
    """
    policy = setup.policy
    models = [lit(setup.ft_model), lit(setup.base_model)]
    default_parallelism = outcomes.sparkSession.sparkContext.defaultParallelism
    id_columns = {
        "run_id": xxhash64("dataset", *models),
        "dataset_id": xxhash64("dataset"),
    }
    keyed_outcomes = outcomes.withColumns(
        id_columns | {"record_id": col("record_index")}
    )
    settings = {
        **dict(zip(DEPLOYMENT_COLUMNS, models)),
        "max_workers": lit(policy.max_workers or default_parallelism),
        "batch_size": lit(policy.batch_size),
        "max_records": lit(max_records).try_cast("int"),
    }
    runs = keyed_outcomes.select(*id_columns).distinct().withColumns(settings)
    write_run_tables(runs, keyed_outcomes, keyed_outcomes, data_dir, setup)


def _summarise_outcomes(outcomes: DataFrame, elapsed_seconds: float) -> DataFrame:
    """Summarise each dataset, prorating elapsed time by record count as datasets run together."""
    counts = outcomes.groupBy("dataset").agg(
        *outcome_count_aggregates(),
        F.sum("n_calls").alias("n_calls"),
        F.sum("n_failed_calls").alias("n_failed_calls"),
        F.min("call_error").alias("example_call_error"),
    )
    totals = outcomes.agg(*outcome_count_aggregates()).first()
    seconds_per_record = elapsed_seconds / max(totals.n_records, 1)
    log.info(
        "%d records: %d ok, %d dead letters, %.3f s each", *totals, seconds_per_record
    )
    return with_summary_rates(counts, col("n_records") * seconds_per_record)


def evaluate_with_shared_prompt(
    records: DataFrame,
    output_dir: str,
    setup: EvaluationSetup,
    suffix: str = JSON_SUFFIX,
) -> Evaluation:
    """Evaluate a record table, taking the system message from each dataset's first record.

    The summary includes the number of records whose own instruction was overridden, and the row
    and column counts of the scores and answers tables.
    """
    prompted_records = with_shared_prompt(
        index_records(records), suffix, markers=setup.markers
    )
    outcomes = evaluate_records(prompted_records, setup, col("system_prompt"))
    files = result_files(outcomes, "dataset_id", records.columns, setup.markers)

    is_overridden = concat("prompt", lit(suffix)) != col("system_prompt")
    n_verdicts = count_if(col("status") == "ok")

    def table_shape(n_rows: Column, file_name: str) -> Column:
        n_columns = len(files[file_name].drop("dataset_id").columns)
        return struct(n_rows.alias("n_rows"), lit(n_columns).alias("n_columns"))

    summary = (
        prepare_records(outcomes, setup.markers)
        .groupBy("dataset_id", "system_prompt")
        .agg(
            count("*").alias("n_records"),
            count_if(is_overridden).alias("n_other_prompt"),
            n_verdicts.alias("n_verdicts"),
            count_if(col("o4_pv_answer") == "").alias("n_unanswered"),
            *[
                avg(score(name)).alias(f"mean_{short_name(name)}")
                for name in CANDIDATES
            ],
            table_shape(n_verdicts, SCORES_FILE).alias("scores_shape"),
            table_shape(count("*"), ANSWERS_FILE).alias("answers_shape"),
        )
    )
    write_result_folders(output_dir, "dataset_id", summary, files)
    return Evaluation(outcomes, summary)
