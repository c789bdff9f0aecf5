"""A cheap surrogate model for the judge: ridge regression of its score on answer features."""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    rint,
    sqrt,
    when,
)

from judgeworks.functions.scores import valid_score
from judgeworks.learning.answer_features import (
    GENERATED_CANDIDATES,
    compute_answer_features,
)
from judgeworks.operators.comparisons import latest_per_record
from judgeworks.runtime.scratch import materialize
from judgeworks.vocabulary import BASE, FINE_TUNED, SAVED_RECORD_KEY

_MODEL_SCHEMA = "term string, weight double"
# Values are quantised to integer multiples of 1 / _QUANTISATION_SCALE before fitting.
_QUANTISATION_SCALE = 1024
# Weak L2 regularisation shrinks the intercept towards _PRIOR_SCORE and the weights towards 0, so
# the solution is unique even with an empty training set.
_RIDGE_PENALTY = 0.01
_PRIOR_SCORE = 0.5


class ValidationResult(NamedTuple):
    """Holdout ``predictions``, and one row of ``errors`` for the model and the mean baseline."""

    predictions: DataFrame
    errors: DataFrame


def build_training_examples(answers: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Join ``compute_answer_features`` output to each record's latest verdict ``score``, if valid.

    Features are computed before the join to avoid shuffling text.
    """
    latest_scores = latest_per_record(
        verdicts, **{name: valid_score(name) for name in GENERATED_CANDIDATES}
    )
    score = when(col("candidate") == BASE, col(BASE)).otherwise(col(FINE_TUNED))
    return (
        compute_answer_features(answers)
        .join(latest_scores, list(SAVED_RECORD_KEY))
        .select(*SAVED_RECORD_KEY, "candidate", score.alias("score"), "features")
        .filter(col("score").isNotNull())
    )


def fit_score_model(examples: DataFrame, model_dir: str) -> None:
    """Fit the model in a single pass and save it as a ``(term, weight)`` table.

    The normal equations are accumulated as integers to keep the fit deterministic. Floating-point
    sums depend on partitioning, so the same examples could yield slightly different models.
    """
    terms = _regression_terms(examples)
    values = [*terms.values(), col("score") - _PRIOR_SCORE]
    quantised = examples.select(
        *[
            rint(value * _QUANTISATION_SCALE).cast("bigint").alias(f"v{i}")
            for i, value in enumerate(values)
        ]
    )
    column_pairs = combinations_with_replacement(quantised.columns, 2)
    sums = quantised.selectExpr(
        *[f"coalesce(sum({a} * {b}), 0)" for a, b in column_pairs]
    ).first()

    moments = np.zeros((len(values), len(values)))
    upper_indices = np.triu_indices(len(values))
    moments[upper_indices] = moments.T[upper_indices] = (
        np.array(sums) / _QUANTISATION_SCALE**2
    )
    weights = np.linalg.solve(
        moments[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(terms)), moments[:-1, -1]
    )
    model = pa.table({"term": list(terms), "weight": weights})
    examples.sparkSession.createDataFrame(model).write.parquet(model_dir)


def predict_scores(df: DataFrame, model_dir: str) -> DataFrame:
    """Replace ``features`` with the saved model's ``predicted`` score, clipped to [0, 1]."""
    weights = dict(
        df.sparkSession.read.schema(_MODEL_SCHEMA).parquet(model_dir).collect()
    )
    prediction = _PRIOR_SCORE + sum(
        value * weights[name] for name, value in _regression_terms(df).items()
    )
    clipped = greatest(least(prediction, lit(1.0)), lit(0.0))
    return df.withColumn("predicted", clipped).drop("features")


def train_and_validate(
    answers: DataFrame, verdicts: DataFrame, model_dir: str, hold_out_every: int = 5
) -> ValidationResult:
    """Fit the model on a training split, then evaluate the saved model on the holdout split.

    Records are split by index, so a question falls in the same split in every run.
    """
    examples = materialize(build_training_examples(answers, verdicts), "examples")
    is_held_out = col("record_index") % hold_out_every == 0
    training = examples.filter(~is_held_out)
    fit_score_model(training, model_dir)
    predictions = predict_scores(examples.filter(is_held_out), model_dir)
    n_training, training_mean = training.agg(count("*"), avg("score")).first()

    def rmse(prediction: Column) -> Column:
        return sqrt(avg((col("score") - prediction) ** 2))

    errors = predictions.agg(
        lit(n_training).cast("bigint").alias("n_training"),
        count("*").alias("n_held_out"),
        rmse(col("predicted")).alias("model_rmse"),
        rmse(lit(training_mean)).alias("training_mean_rmse"),
    )
    return ValidationResult(predictions, errors)


def _regression_terms(df: DataFrame) -> dict[str, Column]:
    feature_names = df.schema["features"].dataType.names
    return {
        "intercept": lit(1.0),
        **{name: col("features")[name] for name in feature_names},
    }
