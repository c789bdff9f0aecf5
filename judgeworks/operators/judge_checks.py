"""Reliability and bias checks for the judge, and quality checks for the reference answers."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    explode,
    inline,
    least,
    length,
    lit,
    min_by,
    posexplode,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from judgeworks.functions.scores import percent, score, valid_score
from judgeworks.operators.comparisons import latest_per_record
from judgeworks.operators.joins import attach_details, with_run_columns
from judgeworks.operators.ordering import place
from judgeworks.vocabulary import (
    CANDIDATES,
    HIGH_QUALITY_THRESHOLD,
    QUESTION_KEY,
    REFERENCE,
    SAVED_RECORD_KEY,
    TEXT_COLUMNS,
)


def _latest_reference_scores(verdicts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the latest reference ``score`` per run and record, dropping it if invalid."""
    latest = latest_per_record(verdicts, score=valid_score(REFERENCE))
    return with_run_columns(latest.filter(col("score").isNotNull()), runs, "dataset_id")


def judge_consistency(verdicts: DataFrame, runs: DataFrame) -> DataFrame:
    """Measure how consistently each pair of runs on a dataset scored the same reference answers.

    A record's scores, one per run of its dataset, are collected and compared within one task. Only
    the partial aggregates per pair of runs are then shuffled.
    """
    histories = (
        _latest_reference_scores(verdicts, runs)
        .groupBy(*QUESTION_KEY)
        .agg(sort_array(collect_list(struct("run_id", "score"))).alias("history"))
    )
    later_scores = F.slice("history", col("position") + 2, F.size("history"))
    score_a = col("a.score")
    score_b = col("b.score")
    agree = (score_a >= HIGH_QUALITY_THRESHOLD) == (score_b >= HIGH_QUALITY_THRESHOLD)
    pairs = (
        histories.select(
            "dataset_id", "history", posexplode("history").alias("position", "a")
        )
        .select("dataset_id", "a", explode(later_scores).alias("b"))
        .groupBy(
            col("a.run_id").alias("run_a"), col("b.run_id").alias("run_b"), "dataset_id"
        )
        .agg(
            count("*").alias("n_common"),
            avg(score_b - score_a).alias("mean_shift"),
            avg(F.abs(score_b - score_a)).alias("mean_abs_diff"),
            percent(count_if(agree), count("*")).alias("agree_pct"),
        )
    )
    for side in "ab":
        judges = runs.select("run_id", "pv_deployment").toDF(
            f"run_{side}", f"judge_{side}"
        )
        pairs = pairs.join(judges, f"run_{side}")
    return pairs.select(
        "run_a",
        "run_b",
        "dataset_id",
        "n_common",
        (col("judge_a") == col("judge_b")).alias("same_judge"),
        "mean_shift",
        "mean_abs_diff",
        "agree_pct",
    )


def weak_references(
    verdicts: DataFrame, runs: DataFrame, answers: DataFrame, min_runs: int = 2
) -> DataFrame:
    """Find reference answers that always scored below the high-quality threshold.

    An answer must have been scored in at least ``min_runs`` runs. The question and answer text come
    from the lowest ``run_id`` among those runs that saved the record.
    """
    low_scoring = (
        _latest_reference_scores(verdicts, runs)
        .groupBy(*QUESTION_KEY)
        .agg(
            count("*").alias("n_runs"),
            avg("score").alias("mean_score"),
            F.max("score").alias("max_score"),
            collect_list("run_id").alias("run_id"),
        )
        .filter(
            (col("n_runs") >= min_runs) & (col("max_score") < HIGH_QUALITY_THRESHOLD)
        )
        .withColumn("run_id", explode("run_id"))
    )
    texts = answers.select(
        *SAVED_RECORD_KEY, struct("extracted_question", "ckp_answer").alias("texts")
    )
    source_run_id = when(col("texts").isNotNull(), col("run_id"))
    metrics = ("n_runs", "mean_score", "max_score")
    return (
        attach_details(low_scoring, texts, SAVED_RECORD_KEY)
        .groupBy(*QUESTION_KEY)
        .agg(
            *[F.max(name).alias(name) for name in metrics],
            min_by("texts", source_run_id).alias("t"),
        )
        .select(*QUESTION_KEY, *metrics, "t.*")
    )


def length_bias(verdicts: DataFrame, answers: DataFrame, runs: DataFrame) -> DataFrame:
    """Correlate each judge's scores with answer length, measured in code points."""
    lengths = answers.select(
        *SAVED_RECORD_KEY,
        *[length(TEXT_COLUMNS[name]).alias(name) for name in CANDIDATES],
    )
    observations = [
        struct(
            lit(name).alias("candidate"),
            col(name).alias("length"),
            valid_score(name).alias("score"),
        )
        for name in CANDIDATES
    ]
    both_vary = (F.min("length") < F.max("length")) & (F.min("score") < F.max("score"))
    covariance = when(both_vary, covar_pop("length", "score"))
    stddev_product = stddev_pop("length") * stddev_pop("score")
    return (
        with_run_columns(
            verdicts.join(lengths, list(SAVED_RECORD_KEY)), runs, "pv_deployment"
        )
        .select(col("pv_deployment").alias("judge"), inline(array(*observations)))
        .filter((col("length") > 0) & col("score").isNotNull())
        .groupBy("judge", "candidate")
        .agg(
            count("*").alias("n"),
            avg("length").alias("mean_length"),
            avg("score").alias("mean_score"),
            try_divide(covariance, stddev_product).alias("correlation"),
            try_divide(covariance, var_pop("length")).alias("slope"),
        )
    )


def tie_break_bias(verdicts: DataFrame, runs: DataFrame) -> DataFrame:
    """Measure each judge's position bias when two candidates tie for the top score.

    An unbiased judge picks each candidate half of the time. ``first_pct`` is the percentage of ties
    won by the candidate shown first, and ``z`` is its deviation from 50% in standard errors.
    """
    best_answer = col("best_answer")
    ties = []
    for first, second in combinations(CANDIDATES, 2):
        (third,) = set(CANDIDATES) - {first, second}
        is_top_tie = (score(first) == score(second)) & (score(first) > score(third))
        pair = struct(
            lit(first).alias("first_shown"), lit(second).alias("second_shown")
        )
        ties.append(when(is_top_tie & best_answer.isin(first, second), pair))
    n_ties = F.sum("n_ties")
    n_first = F.sum("n_first")
    return (
        verdicts.withColumn("tie", coalesce(*ties))
        .filter(col("tie").isNotNull())
        .groupBy("run_id", "tie")
        .agg(
            count("*").alias("n_ties"),
            count_if(best_answer == col("tie.first_shown")).alias("n_first"),
        )
        .join(runs, "run_id")
        .groupBy(
            col("pv_deployment").alias("judge"), "tie.first_shown", "tie.second_shown"
        )
        .agg(
            n_ties.alias("n_ties"),
            percent(n_first, n_ties).alias("first_pct"),
            ((2 * n_first - n_ties) / sqrt(n_ties)).alias("z"),
        )
    )


def review_sample(verdicts: DataFrame, size: int = 5, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` verdicts per run and winner for human review, with sampling weights.

    Taking the lowest hashes of ``verdict_id`` makes the sample uniform within each stratum and
    independent of row order.
    """
    best_answer = col("best_answer")
    stratum = when(best_answer.isin(*CANDIDATES), best_answer).otherwise("other")
    stratum_key = ["run_id", "stratum"]
    strata = verdicts.select("run_id", stratum.alias("stratum"), "verdict_id")
    sample_hash = xxhash64(lit(seed), "verdict_id")
    ranked = strata.withColumn("pick_no", place(stratum_key, sample_hash, "verdict_id"))
    stratum_sizes = strata.groupBy(stratum_key).agg(count("*").alias("n_stratum"))
    weight = col("n_stratum") / least("n_stratum", lit(size))
    return (
        ranked.filter(col("pick_no") <= size)
        .join(stratum_sizes, stratum_key)
        .select(
            *stratum_key, "pick_no", "verdict_id", "n_stratum", weight.alias("weight")
        )
    )
