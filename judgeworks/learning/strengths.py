"""Bradley-Terry strengths, which rank all deployments on one scale even without direct comparisons."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, signum

from judgeworks.functions.scores import valid_score_gain
from judgeworks.learning.solving import solve_conjugate_gradient

_TOLERANCE = 1e-11
_MAX_ITERATIONS = 500


def compute_deployment_strengths(verdicts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return ``n_games``, ``points`` and ``strength`` for each deployment.

    A verdict with two valid scores counts as a game between its run's fine-tuned and base
    deployments, and a tie gives each half a point. As a prior, every deployment also gets one tie
    against an anchor of strength 1, which fixes the scale and keeps unbeaten strengths finite.

    Spark aggregates the verdicts to one row per compared pair of deployments, so at most one per
    run. Only those rows are collected to the driver for the fit.
    """
    points = (signum(valid_score_gain()) + 1) / 2
    matchups = (
        verdicts.groupBy("run_id")
        .agg(count(points).alias("games"), F.sum(points).alias("points"))
        .join(runs, "run_id")
        .where((col("games") > 0) & (col("ft_deployment") != col("pv_deployment")))
        .groupBy("ft_deployment", "pv_deployment")
        .agg(F.sum("games").alias("games"), F.sum("points").alias("points"))
        .toArrow()
        .to_pandas()
        .sort_values(["ft_deployment", "pv_deployment"])
    )
    player_ids, deployments = pd.factorize(
        pd.concat([matchups.ft_deployment, matchups.pv_deployment])
    )
    wins = matchups.points.to_numpy(float)
    games = matchups.games.to_numpy(float)
    table = pa.table(
        {
            "deployment": pa.array(deployments, pa.string()),
            "n_games": np.bincount(player_ids, np.tile(games, 2)).astype(np.int64),
            "points": np.bincount(
                player_ids, np.concatenate([wins, games - wins])
            ).astype(float),
            "strength": fit_bradley_terry(
                *player_ids.reshape(2, len(matchups)), wins, games - wins
            ),
        }
    )
    return verdicts.sparkSession.createDataFrame(table)


def fit_bradley_terry(
    players: np.ndarray, opponents: np.ndarray, wins: np.ndarray, losses: np.ndarray
) -> np.ndarray:
    """Fit strengths by maximum likelihood from the points ``players`` won and lost to ``opponents``.

    Uses Newton's method on log strengths. The usual fixed-point iteration needs about as many
    steps as there are games, because only a single tied game anchors the scale.
    """
    n_players = max(players.max(initial=-1), opponents.max(initial=-1)) + 1
    log_strength = np.zeros(n_players)

    def net_by_player(values: np.ndarray) -> np.ndarray:
        return np.bincount(players, values, n_players) - np.bincount(
            opponents, values, n_players
        )

    def hessian_matvec(vector: np.ndarray) -> np.ndarray:
        return (
            net_by_player(variance * (vector[players] - vector[opponents]))
            + anchor_variance * vector
        )

    for _ in range(_MAX_ITERATIONS):
        log_odds = log_strength[players] - log_strength[opponents]
        p_win, p_loss, p_beat_anchor = (
            1 / (1 + np.exp(-x)) for x in (log_odds, -log_odds, log_strength)
        )
        gradient = net_by_player(wins * p_loss - losses * p_win) + 0.5 - p_beat_anchor
        variance, anchor_variance = (wins + losses) * p_win * p_loss, p_beat_anchor * (
            1 - p_beat_anchor
        )
        diagonal = np.bincount(players, variance, n_players) + np.bincount(
            opponents, variance, n_players
        )
        step = solve_conjugate_gradient(
            hessian_matvec, gradient, diagonal + anchor_variance
        )
        step_bound = 2 * np.abs(step).max(initial=0)
        if step_bound < _TOLERANCE:
            return np.exp(log_strength + step)
        # For a logistic likelihood, this damping guarantees that the step never overshoots.
        log_strength += step * np.log1p(step_bound) / step_bound
    raise ArithmeticError("The strengths did not converge.")
