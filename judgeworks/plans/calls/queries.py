"""Cost, reliability and load reports on the call log."""

from pyspark.sql import DataFrame, SparkSession

from judgeworks.operators import call_timelines, calls, costs, forecast
from judgeworks.sources.tables import read_table, read_tables


def call_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's call failure rate and throughput in records per minute."""
    return calls.call_metrics(read_table(spark, data_dir, "model_calls"))


def token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate token usage by run and stage, including superseded calls."""
    return calls.token_usage(read_table(spark, data_dir, "model_calls"))


def run_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cost, cost per usable verdict and wasted spend at point-in-time prices."""
    return costs.run_costs(*read_tables(spark, data_dir, "model_calls", "token_prices"))


def retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retry recovery rate and time to recovery for each deployment."""
    return calls.retry_recovery(read_table(spark, data_dir, "model_calls"))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles per deployment and stage, for tuning timeouts."""
    return calls.latency_percentiles(read_table(spark, data_dir, "model_calls"))


def failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals of repeated call failures for each deployment."""
    return call_timelines.failure_bursts(read_table(spark, data_dir, "model_calls"))


def peak_call_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each deployment's peak concurrency and request rate, to size workers to a quota."""
    return call_timelines.peak_call_load(read_table(spark, data_dir, "model_calls"))


def forecast_remaining_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the calls, tokens and time needed to finish each stopped run."""
    tables = read_tables(
        spark, data_dir, "eval_runs", "question_records", "model_calls"
    )
    return forecast.remaining_work(*tables)
