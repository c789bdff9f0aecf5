"""Cross-run reports on deployments, topics and judge quality."""

from pyspark.sql import DataFrame, SparkSession

from judgeworks.operators import comparisons, judge_checks
from judgeworks.sources.tables import read_table, read_tables


def deployment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank fine-tuned deployments by win rate against the base model."""
    verdicts, runs = read_tables(spark, data_dir, "answer_scores", "eval_runs")
    return comparisons.deployment_leaderboard(verdicts, runs)


def gain_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each run's gain from fine-tuning is statistically significant."""
    return comparisons.gain_significance(read_table(spark, data_dir, "answer_scores"))


def compare_consecutive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run, record by record, with the previous run on the same dataset."""
    verdicts, runs = read_tables(spark, data_dir, "answer_scores", "eval_runs")
    return comparisons.compare_consecutive_runs(verdicts, runs)


def worst_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's ten largest fine-tuned score regressions, with their text for review."""
    verdicts, answers = read_tables(spark, data_dir, "answer_scores", "saved_answers")
    return comparisons.worst_regressions(verdicts, answers)


def scores_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate score gains and losses by fine-tuned deployment and topic, with subtotals."""
    tables = read_tables(spark, data_dir, "answer_scores", "saved_answers", "eval_runs")
    return comparisons.scores_by_topic(*tables)


def question_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct questions evaluated per fine-tuned deployment."""
    answers, runs = read_tables(spark, data_dir, "saved_answers", "eval_runs")
    return comparisons.question_coverage(answers, runs)


def judge_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure score agreement between pairs of runs on the same reference answers."""
    verdicts, runs = read_tables(spark, data_dir, "answer_scores", "eval_runs")
    return judge_checks.judge_consistency(verdicts, runs)


def weak_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reference answers that scored below the high-quality threshold in every run."""
    tables = read_tables(spark, data_dir, "answer_scores", "eval_runs", "saved_answers")
    return judge_checks.weak_references(*tables)


def length_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each judge gives longer answers higher scores."""
    tables = read_tables(spark, data_dir, "answer_scores", "saved_answers", "eval_runs")
    return judge_checks.length_bias(*tables)


def tie_break_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each judge for position bias: breaking ties in favour of the first answer shown."""
    verdicts, runs = read_tables(spark, data_dir, "answer_scores", "eval_runs")
    return judge_checks.tie_break_bias(verdicts, runs)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of verdicts, stratified by run and winner, for manual review."""
    return judge_checks.review_sample(read_table(spark, data_dir, "answer_scores"))
