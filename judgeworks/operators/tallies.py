"""Additive verdict aggregates that can be merged after a join or across micro-batches."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from judgeworks.functions.scores import fine_tuned_wins, percent, score, short_name
from judgeworks.vocabulary import CANDIDATES

_CANDIDATE_NAMES = [short_name(candidate) for candidate in CANDIDATES]
COUNT_COLUMNS = ("n_verdicts", "n_wins", *[f"n_{name}" for name in _CANDIDATE_NAMES])
SUM_COLUMNS = tuple(f"sum_{name}" for name in _CANDIDATE_NAMES)


def verdict_total_aggs() -> list[Column]:
    """Return aggregates for verdict and win counts and each candidate's score count and sum."""
    scores = [score(candidate) for candidate in CANDIDATES]
    counts = [count("*"), count_if(fine_tuned_wins()), *map(count, scores)]
    totals = [*counts, *map(F.sum, scores)]
    return [
        total.alias(name) for name, total in zip(COUNT_COLUMNS + SUM_COLUMNS, totals)
    ]


def merge_total_aggs() -> list[Column]:
    """Return aggregates that merge partial totals by summing them."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS + SUM_COLUMNS]


def means_and_win_rate() -> list[Column]:
    """Return expressions that derive each candidate's mean score and ``win_pct`` from totals."""
    return [
        *[
            try_divide(f"sum_{name}", f"n_{name}").alias(f"mean_{name}")
            for name in _CANDIDATE_NAMES
        ],
        percent(col("n_wins"), col("n_verdicts")).alias("win_pct"),
    ]
