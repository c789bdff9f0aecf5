"""Reports that compare fine-tuning results across runs, deployments and topics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    lower,
    max_by,
    nullif,
    sqrt,
    stddev_samp,
    trim,
    try_divide,
    when,
)

from judgeworks.functions.scores import percent, score, valid_score_gain
from judgeworks.functions.text import has_text
from judgeworks.operators.joins import attach_details, with_run_columns
from judgeworks.operators.ordering import place
from judgeworks.operators.tallies import (
    means_and_win_rate,
    merge_total_aggs,
    verdict_total_aggs,
)
from judgeworks.vocabulary import (
    ANSWER_COLUMNS,
    BASE,
    RUN_KEY,
    FINE_TUNED,
    REASONING_COLUMNS,
    SAVED_RECORD_KEY,
)

_Z_95 = 1.96


def latest_per_record(verdicts: DataFrame, **values: Column) -> DataFrame:
    """Return ``values`` from the latest saved verdict of each run and record.

    Verdicts with a null ``record_index`` are excluded.
    """
    return (
        verdicts.filter(col("record_index").isNotNull())
        .groupBy(*SAVED_RECORD_KEY)
        .agg(
            *[max_by(value, "verdict_id").alias(name) for name, value in values.items()]
        )
    )


def deployment_leaderboard(verdicts: DataFrame, runs: DataFrame) -> DataFrame:
    """Rank fine-tuned deployments by win rate over all their runs, weighting verdicts equally."""
    gain = score(FINE_TUNED) - score(BASE)
    per_run = verdicts.groupBy("run_id").agg(
        *verdict_total_aggs(),
        count(gain).alias("n_gains"),
        F.sum(gain).alias("sum_gains")
    )
    return (
        per_run.join(runs, "run_id")
        .groupBy("ft_deployment")
        .agg(
            count("*").alias("n_runs"),
            F.sum("n_verdicts").alias("n_verdicts"),
            try_divide(F.sum("sum_fine_tuned"), F.sum("n_fine_tuned")).alias(
                "mean_score"
            ),
            try_divide(F.sum("sum_gains"), F.sum("n_gains")).alias("mean_gain"),
            percent(F.sum("n_wins"), F.sum("n_verdicts")).alias("win_pct"),
        )
        .withColumn("place", place([], desc("win_pct"), "ft_deployment"))
    )


def gain_significance(verdicts: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Compute the mean gain over the base model, its normal 95% CI and a sign test z-score."""
    gains = verdicts.select(*by, valid_score_gain().alias("gain")).filter(
        col("gain").isNotNull()
    )
    n_wins = count_if(col("gain") > 0)
    n_losses = count_if(col("gain") < 0)
    mean = avg("gain")
    std_error = stddev_samp("gain") / sqrt(count("*"))
    return gains.groupBy(*by).agg(
        count("*").alias("n_pairs"),
        n_wins.alias("n_wins"),
        n_losses.alias("n_losses"),
        mean.alias("mean_gain"),
        std_error.alias("std_error"),
        (mean - std_error * _Z_95).alias("ci_low"),
        (mean + std_error * _Z_95).alias("ci_high"),
        try_divide(n_wins - n_losses, sqrt(n_wins + n_losses)).alias("sign_z"),
    )


def compare_consecutive_runs(verdicts: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each run's fine-tuned scores, record by record, with its dataset's previous run.

    Runs that saved no verdict with a record index are skipped.
    """
    dataset_window = Window.partitionBy("dataset_id").orderBy("started_at", "run_id")
    scored_runs = (
        verdicts.filter(col("record_index").isNotNull()).select("run_id").distinct()
    )
    run_pairs = (
        runs.join(scored_runs, "run_id")
        .select(
            "run_id",
            lag("run_id").over(dataset_window).alias("previous_run_id"),
            "dataset_id",
        )
        .filter(col("previous_run_id").isNotNull())
    )

    # Each window partition has at most one row per run of the dataset, regardless of run size.
    record_window = Window.partitionBy("dataset_id", "record_index").orderBy(
        "started_at", "run_id"
    )
    latest_scores = latest_per_record(verdicts, score=score(FINE_TUNED))
    change = col("change")
    counts = {
        "n_common": count(change),
        "n_better": count_if(change > 0),
        "n_worse": count_if(change < 0),
        "n_same": count_if(change == 0),
    }
    changes = (
        with_run_columns(latest_scores, runs, "dataset_id", "started_at")
        .withColumn("previous_run_id", lag("run_id").over(record_window))
        .withColumn("change", col("score") - lag("score").over(record_window))
        .groupBy("run_id", "previous_run_id")
        .agg(
            *[n.alias(name) for name, n in counts.items()],
            avg(change).alias("mean_change")
        )
    )
    return run_pairs.join(changes, ["run_id", "previous_run_id"], "left").fillna(
        0, list(counts)
    )


def worst_regressions(
    verdicts: DataFrame, answers: DataFrame, top: int = 10
) -> DataFrame:
    """Return each run's ``top`` verdicts by fine-tuned score loss, with their texts for review.

    Spark applies the top-N limit to each partition before the shuffle, so large runs stay cheap.
    """
    reasoning_column = REASONING_COLUMNS[FINE_TUNED]
    text_columns = ("extracted_question", *ANSWER_COLUMNS)
    regressions = (
        verdicts.filter(valid_score_gain() < 0)
        .select(
            *SAVED_RECORD_KEY,
            "verdict_id",
            F.round(-valid_score_gain(), 6).alias("loss"),
            reasoning_column
        )
        .withColumn("place", place(RUN_KEY, desc("loss"), "verdict_id"))
        .filter((col("place") <= top) & (col("loss") > 0))
    )
    return attach_details(
        regressions, answers.select(*SAVED_RECORD_KEY, *text_columns), SAVED_RECORD_KEY
    ).select(
        "run_id",
        "place",
        "verdict_id",
        "record_index",
        "loss",
        *text_columns,
        reasoning_column
    )


def scores_by_topic(
    verdicts: DataFrame, answers: DataFrame, runs: DataFrame
) -> DataFrame:
    """Roll up mean scores and win rate by fine-tuned deployment and topic.

    The ``grain`` column identifies each row's subtotal level.
    """
    # Pre-aggregating per record collapses a run's null-key verdicts into one row before the join.
    per_record = verdicts.groupBy(*SAVED_RECORD_KEY).agg(*verdict_total_aggs())
    topic = coalesce(nullif(lower(trim("topic")), lit("")), lit("unknown"))
    per_topic = (
        per_record.join(
            answers.select(*SAVED_RECORD_KEY, "topic"), list(SAVED_RECORD_KEY), "left"
        )
        .groupBy("run_id", "topic")
        .agg(*merge_total_aggs())
        .withColumn("topic", topic)
    )
    grain = (
        when(grouping("ft_deployment") == 1, "all")
        .when(grouping("topic") == 1, "deployment")
        .otherwise("topic")
    )
    return (
        per_topic.join(runs, "run_id")
        .rollup("ft_deployment", "topic")
        .agg(grain.alias("grain"), *merge_total_aggs())
        .select("grain", "ft_deployment", "topic", "n_verdicts", *means_and_win_rate())
        .fillna("", ["ft_deployment", "topic"])
    )


def question_coverage(
    answers: DataFrame, runs: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate the number of distinct questions answered, per fine-tuned deployment and overall.

    Each run is reduced to a HyperLogLog sketch, so no question text is shuffled. The default size
    has a relative standard error of 0.8%.
    """
    per_run = (
        answers.filter(has_text("extracted_question") & has_text("o4_ft_answer"))
        .groupBy("run_id")
        .agg(
            count("*").alias("n_answers"),
            hll_sketch_agg("extracted_question", sketch_bits).alias("sketch"),
        )
    )
    return (
        per_run.join(runs, "run_id")
        .rollup("ft_deployment")
        .agg(
            when(grouping("ft_deployment") == 1, "all")
            .otherwise("deployment")
            .alias("grain"),
            F.sum("n_answers").alias("n_answers"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_questions"),
        )
        .select("grain", "ft_deployment", "n_answers", "n_questions")
        .fillna("", "ft_deployment")
    )
