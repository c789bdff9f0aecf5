"""Test shuffles and output when rebuilding runs from the call log, using synthetic data."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from judgeworks.jobs.rebuild import rebuild_logged_runs
from judgeworks.jobs.results import result_files
from judgeworks.operators.outcomes import build_outcomes_from_log
from judgeworks.operators.records import prepare_records
from judgeworks.runtime.scratch import materialize
from judgeworks.sources.exports import write_csv
from judgeworks.sources.tables import read_tables
from judgeworks.vocabulary import ANSWERS_FILE, SECTION_COLUMNS
from tests.support.clients import record
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.warehouse import Warehouse


@pytest.fixture
def tables(spark, tmp_path_factory):
    edge_cases = [
        {"messages": None},
        {"messages": []},
        {"reference_answer": None},
        {"record_id": None},
    ]
    records = [record(number) for number in (3, 1, 2, 1, 0)]
    records += [
        record(number) | overrides for number, overrides in enumerate(edge_cases, 4)
    ]
    responses = {"ft": '{"answer": "f"}', "base": '{"answer": null}', "judge": "{}"}
    call = {"run_id": 1, "call_id": 0, "attempt": 1, "success": True}
    calls = [
        call | {"record_id": number, "stage": stage, "content": content}
        for number in (0, 0, 1, 4)
        for stage, content in responses.items()
    ]
    runs = [{"run_id": run, "dataset_id": 1} for run in (1, 2)]
    rows_by_table = {
        "eval_runs": runs,
        "question_records": records,
        "model_calls": calls,
    }
    return read_tables(
        spark,
        Warehouse.write(tmp_path_factory.mktemp("log"), rows_by_table).dir,
        *rows_by_table,
    )


def get_shuffled_columns(df):
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput (.*)", plan)))
    )


def test_only_required_text_columns_are_shuffled(
    tables, tmp_path, no_broadcast, monkeypatch
):
    original_init = DataFrameWriter.__init__
    shuffled_on_write = set()

    def spy_init(writer, df):
        shuffled_on_write.update(get_shuffled_columns(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    outcomes_df = rebuild_logged_runs(*tables, str(tmp_path))
    assert "messages" in shuffled_on_write and not shuffled_on_write & set(
        SECTION_COLUMNS
    )
    questions_df = outcomes_df.select("record_id", "extracted_question")
    assert get_shuffled_columns(questions_df) == set(questions_df.columns)


def test_rebuild_matches_direct_export_for_null_and_duplicate_records(tables, tmp_path):
    _, records_df, _ = tables
    logged_outcomes_df = materialize(build_outcomes_from_log(*tables), "outcomes")
    joined_df = logged_outcomes_df.join(records_df.drop("dataset_id"), "record_id")
    answers_df = result_files(joined_df, "run_id", records_df.columns)[ANSWERS_FILE]
    write_csv(answers_df, f"{tmp_path}/plain", "run_id")

    outcomes_df = rebuild_logged_runs(*tables, f"{tmp_path}/rebuilt")
    assert_same_rows(outcomes_df, collect_rows(prepare_records(joined_df)))
    for run in (1, 2):
        (expected_csv,) = tmp_path.glob(f"plain/run_id={run}/*.csv")
        (rebuilt_csv,) = tmp_path.glob(
            f"rebuilt/run_id={run}/file={ANSWERS_FILE}/*.csv"
        )
        assert rebuilt_csv.read_text() == expected_csv.read_text()
