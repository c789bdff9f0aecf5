"""Test each query's output columns and the physical plan properties that affect scalability."""

import inspect
import re

import pytest

from judgeworks.operators.calls import retry_recovery
from judgeworks.operators.judge_checks import length_bias
from judgeworks.plans.catalog import named_queries
from judgeworks.runtime.session import session_settings
from judgeworks.vocabulary import SAVED_RECORD_KEY, SCORE_COLUMNS, TEXT_COLUMNS
from tests.support.warehouse import make_table_df

# These queries return one row per deployment or theme, and rank those rows globally.
GLOBALLY_RANKED_QUERIES = {"deployment_leaderboard", "cluster_judge_reasoning"}
NATIVE_SUBJECTS = ("records", "scores", "comparisons", "saved_runs", "calls")

REPORTS = {
    name: query
    for name, query in named_queries().items()
    if not {"output_dir", "setup"} & set(inspect.signature(query).parameters)
}


def get_executed_plan(spark, warehouse, name):
    result = named_queries()[name](spark, warehouse.dir)
    return result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["decode_answers", "record_outcomes", "build_judge_inputs"]
)
def test_response_decoding_uses_single_python_udf_pass(spark, sample, name):
    assert get_executed_plan(spark, sample, name).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "name", ["call_metrics", "token_usage", "retry_recovery", "peak_call_load"]
)
def test_call_log_reports_prune_content_column(spark, sample, name):
    assert "content#" not in get_executed_plan(spark, sample, name)


@pytest.mark.parametrize(
    "name", ["worst_regressions", "review_sample", "lookup_records"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(spark, sample, name)
    )


def test_filters_are_pushed_down_to_scan(spark, sample):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        assert "Not(EqualTo(success,true))" in get_executed_plan(
            spark, sample, "failure_bursts"
        )
        assert "EqualTo(stage,judge)" in get_executed_plan(
            spark, sample, "decode_verdicts"
        )


def test_aqe_splits_joins_on_skewed_record_key(spark, no_broadcast):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "1L AS run_id",
        "id AS call_id",
        "id AS verdict_id",
        "if(id % 3 = 0, 0, id) AS record_id",
        "record_id AS record_index",
        "1 AS attempt",
        "false AS success",
        "timestamp_seconds(id) AS started_at",
        *[
            f"hex(id % 2) AS {name}"
            for name in ("stage", "deployment", *TEXT_COLUMNS.values())
        ],
        *[f"id / 9e4 AS {name}" for name in SCORE_COLUMNS.values()],
    )
    verdicts_df = skewed_df.select(
        "verdict_id", *SAVED_RECORD_KEY, *SCORE_COLUMNS.values()
    )
    answers_df = skewed_df.filter("record_index = verdict_id")
    runs_df = make_table_df(
        spark, "eval_runs", [{"run_id": 1, "pv_deployment": "plain"}]
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_settings(spark, skew_join_conf):
        for result in (
            retry_recovery(skewed_df),
            length_bias(verdicts_df, answers_df, runs_df),
        ):
            result.collect()
            assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
