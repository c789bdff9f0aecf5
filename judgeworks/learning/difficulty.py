"""Jointly estimate deployment ability and question ease.

The model is ``score = ability + ease``, fitted by least squares with a unit ridge penalty on each
ease. Given the abilities, a question's ease is its residual sum divided by (count + 1).
Substituting this leaves one equation per deployment, regardless of the number of questions. The
system is solved with matrix-free conjugate gradients over the sparse deployment-question counts.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    stack,
    struct,
)

from judgeworks.functions.scores import valid_score
from judgeworks.learning.solving import solve_conjugate_gradient
from judgeworks.operators.joins import fits_broadcast, join_lookup, with_run_columns
from judgeworks.runtime.scratch import materialize
from judgeworks.runtime.shipping import ship_package
from judgeworks.vocabulary import BASE, FINE_TUNED, QUESTION_KEY


class DifficultyFit(NamedTuple):
    """Fitted parameters: one row per deployment in ``abilities`` and per question in ``eases``."""

    abilities: DataFrame
    eases: DataFrame


def fit_difficulty(verdicts: DataFrame, runs: DataFrame) -> DifficultyFit:
    """Fit the model to the valid fine-tuned and base scores of all verdicts with a record index."""
    questions = materialize(_aggregate_by_question(verdicts, runs), "questions")
    cells = questions.select(
        *QUESTION_KEY, "shrinkage", "question_total", inline("cells")
    )
    explained = col("n") * col("question_total") * col("shrinkage")
    totals = (
        cells.groupBy("deployment")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("total") / F.sum("n")).alias("raw_mean"),
            F.sum(col("total") - explained).alias("target"),
        )
        .toArrow()
        .sort_by("deployment")
    )
    n = totals["n"].to_numpy()
    target = totals["target"].to_numpy()
    ease_correction = _build_ease_correction(
        questions, totals["deployment"].combine_chunks()
    )
    ability = pa.array(
        solve_conjugate_gradient(lambda x: n * x - ease_correction(x), target, n)
    )
    abilities = verdicts.sparkSession.createDataFrame(
        totals.drop_columns("target").append_column("ability", ability)
    )

    residual = (col("total") - col("n") * col("ability")) * col("shrinkage")
    eases = (
        join_lookup(cells, abilities.drop("n"), ["deployment"], "record_index")
        .groupBy(*QUESTION_KEY)
        .agg(F.sum("n").alias("n"), F.sum(residual).alias("ease"))
    )
    return DifficultyFit(abilities, eases)


def _aggregate_by_question(verdicts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per question, with a ``(deployment, n, total)`` cell per scored deployment."""
    indexed_verdicts = verdicts.filter(col("record_index").isNotNull())
    observation = stack(
        lit(2),
        "ft_deployment",
        valid_score(FINE_TUNED),
        "pv_deployment",
        valid_score(BASE),
    )
    return (
        with_run_columns(
            indexed_verdicts, runs, "dataset_id", "ft_deployment", "pv_deployment"
        )
        .select(*QUESTION_KEY, observation.alias("deployment", "score"))
        .filter(col("score").isNotNull())
        .groupBy(*QUESTION_KEY, "deployment")
        .agg(count("*").alias("n"), F.sum("score").alias("total"))
        .groupBy(*QUESTION_KEY)
        .agg(
            sort_array(collect_list(struct("deployment", "n", "total"))).alias("cells"),
            F.sum("total").alias("question_total"),
            (1 / (F.sum("n") + 1)).alias("shrinkage"),
        )
    )


def _build_ease_correction(
    questions: DataFrame, deployments: pa.Array
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps abilities to the per-deployment amount absorbed by the eases.

    Most questions in a dataset share the same deployments and observation counts, so each distinct
    pattern is aggregated into one row. The patterns are collected to the driver if small enough;
    otherwise each matrix-vector product runs as a Spark job.
    """
    pattern_columns = [
        col("cells.deployment").alias("names"),
        col("cells.n").alias("n"),
    ]
    pattern_weights = questions.groupBy(pattern_columns).agg(
        F.sum("shrinkage").alias("weight")
    )
    patterns = materialize(pattern_weights, "line-ups")
    if fits_broadcast(patterns):
        batches = patterns.toArrow().to_batches()
        return lambda abilities: sum(
            _compute_ease_correction(batch, deployments, abilities) for batch in batches
        )
    ship_package(questions.sparkSession)

    def compute_on_executors(abilities: np.ndarray) -> np.ndarray:
        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                correction = _compute_ease_correction(batch, deployments, abilities)
                yield pa.record_batch(
                    {
                        "place": np.flatnonzero(correction),
                        "part": correction[correction != 0],
                    }
                )

        partial_sums = patterns.mapInArrow(
            compute_partial_sums, "place bigint, part double"
        )
        return np.bincount(
            *partial_sums.groupBy("place").sum("part").toArrow().columns,
            len(deployments)
        )

    return compute_on_executors


def _compute_ease_correction(
    patterns: pa.RecordBatch, deployments: pa.Array, abilities: np.ndarray
) -> np.ndarray:
    row_idx = pc.list_parent_indices(patterns["n"]).to_numpy()
    deployment_idx = pc.index_in(patterns["names"].flatten(), deployments).to_numpy()
    n = patterns["n"].flatten().to_numpy()
    weighted_sums = (
        np.bincount(row_idx, n * abilities[deployment_idx])
        * patterns["weight"].to_numpy()
    )
    return np.bincount(deployment_idx, n * weighted_sums[row_idx], len(deployments))
