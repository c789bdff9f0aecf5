"""Jobs that run pairwise or per-criterion rubric judging on saved answers.

Both jobs require a new ``output_dir``. They write the decoded replies to ``replies`` and the raw
text of non-JSON replies to ``bad_responses``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from judgeworks.clients.setup import EvaluationSetup
from judgeworks.operators.evaluation import judge_by_rubric, judge_pairwise
from judgeworks.operators.outcomes import extract_dead_letters
from judgeworks.operators.rubric import explode_candidate_marks
from judgeworks.sources.exports import write_json
from judgeworks.sources.tables import conform_to_schema, table_path
from judgeworks.vocabulary import RUN_KEY, SAVED_RECORD_KEY


def run_pairwise_judging(
    answers: DataFrame, output_dir: str, setup: EvaluationSetup
) -> DataFrame:
    """Judge each fine-tuned answer against its reference and return the saved verdicts."""
    judged = judge_pairwise(answers, setup, f"{output_dir}/replies")
    write_json(
        extract_dead_letters(judged, RUN_KEY), f"{output_dir}/bad_responses", "run_id"
    )
    return judged


def run_rubric_scoring(
    verdicts: DataFrame, answers: DataFrame, output_dir: str, setup: EvaluationSetup
) -> DataFrame:
    """Score each verdict's answers against the rubric and write the ``rubric_marks`` table.

    Makes one call per record, regardless of how many verdicts it has. Returns one row per verdict
    and candidate, including rows whose call was unsuccessful.
    """
    join_keys = list(SAVED_RECORD_KEY)
    verdict_keys = verdicts.select("verdict_id", *join_keys)
    matched_answers = answers.join(
        verdict_keys.select(join_keys).distinct(), join_keys, "left_semi"
    )
    judged = judge_by_rubric(matched_answers, setup, f"{output_dir}/replies")
    write_json(
        extract_dead_letters(judged, RUN_KEY), f"{output_dir}/bad_responses", "run_id"
    )
    marks = explode_candidate_marks(
        verdict_keys.join(judged, join_keys), ["verdict_id", "status"]
    )
    valid_marks = conform_to_schema(marks.filter(col("status") == "ok"), "rubric_marks")
    valid_marks.write.parquet(table_path(output_dir, "rubric_marks"))
    return marks
