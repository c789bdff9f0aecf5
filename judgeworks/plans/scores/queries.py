"""Per-run reports on verdicts and rubric marks."""

from pyspark.sql import DataFrame, SparkSession

from judgeworks.functions.scores import score_differences
from judgeworks.operators import rubric
from judgeworks.sources.tables import read_table, read_tables
from judgeworks.vocabulary import VERDICT_COLUMNS


def rubric_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rubric's score bands and caps to the per-criterion marks."""
    return rubric.rubric_scores(read_table(spark, data_dir, "rubric_marks"))


def rubric_judge_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare judge totals with rubric totals and count the judge's score cap violations."""
    return rubric.rubric_judge_gap(
        *read_tables(spark, data_dir, "rubric_marks", "answer_scores")
    )
