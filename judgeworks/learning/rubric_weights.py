"""Estimate the effective weight of each rubric criterion in the judge's overall scores."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, least

from judgeworks.functions.batched import apply_batched_udf
from judgeworks.operators.rubric import CRITERIA, join_marks_to_scores

_FIT_COLUMNS = ("intercept", *[f"w_{criterion}" for criterion in CRITERIA], "rmse")

# Marks are treated as numerically collinear if their correlation matrix has a smaller eigenvalue.
_MIN_EIGENVALUE = 1e-11


def fit_rubric_weights(marks: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Regress the judge's score on the four marks per candidate, using single-pass covariances.

    Answers with a defect are excluded because their score is set by a cap. The fit is null when
    the regression has no unique solution.
    """
    variables = (*CRITERIA, "score")
    covariances = [covar_pop(*sorted(pair)) for pair in product(variables, repeat=2)]
    moments = (
        join_marks_to_scores(marks, verdicts)
        .filter(col("cap") == 1)
        .groupBy("candidate")
        .agg(
            count("*").alias("n"),
            array(*map(avg, variables)).alias("means"),
            array(*covariances).alias("covariances"),
            least(*[F.min(name) < F.max(name) for name in CRITERIA]).alias("all_vary"),
        )
    )
    fit_schema = ", ".join(f"{name} double" for name in _FIT_COLUMNS)
    fit = apply_batched_udf(
        _solve_least_squares, fit_schema, "means", "covariances", "all_vary"
    )
    return moments.withColumn("fit", fit).select("candidate", "n", "fit.*")


def _solve_least_squares(
    means: list[float], covariances: list[float], all_vary: bool
) -> tuple | None:
    if not all_vary:
        return None
    cov_matrix = np.reshape(covariances, (len(means), len(means)))
    cov_xx = cov_matrix[:-1, :-1]
    cov_xy = cov_matrix[:-1, -1]
    stddev = np.sqrt(cov_xx.diagonal())
    if np.linalg.eigvalsh(cov_xx / np.outer(stddev, stddev)).min() < _MIN_EIGENVALUE:
        return None
    weights = np.linalg.solve(cov_xx, cov_xy)
    residual_variance = max(cov_matrix[-1, -1] - weights @ cov_xy, 0.0)
    return means[-1] - weights @ means[:-1], *weights, np.sqrt(residual_variance)
