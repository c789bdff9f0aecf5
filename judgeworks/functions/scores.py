"""Column expressions for the scores in a verdict table.

Spark orders NaN above every number, so a raw NaN score would win every comparison. Reports read
scores only through ``score`` or ``valid_score``, which convert NaN to null.
"""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, stack, try_divide, when

from judgeworks.vocabulary import BASE, CANDIDATES, FINE_TUNED, REFERENCE, SCORE_COLUMNS

# Score differences shown in charts, as (minuend, subtrahend) pairs.
CHARTED_PAIRS = ((REFERENCE, FINE_TUNED), (FINE_TUNED, BASE), (REFERENCE, BASE))


def score(candidate: str) -> Column:
    """Return a candidate's score if it is finite, even outside [0, 1], otherwise null."""
    value = col(SCORE_COLUMNS[candidate])
    return when(F.abs(value) < math.inf, value)


def valid_score(candidate: str) -> Column:
    """Return a candidate's score if it is in the rubric's [0, 1] range, otherwise null."""
    value = col(SCORE_COLUMNS[candidate])
    return when(value.between(0, 1), value)


def valid_score_gain() -> Column:
    """Return the fine-tuned score minus the base score, or null unless both are in [0, 1]."""
    return valid_score(FINE_TUNED) - valid_score(BASE)


def fine_tuned_wins() -> Column:
    """Return whether the fine-tuned score exceeds the base score, or null if either is missing."""
    return score(FINE_TUNED) > score(BASE)


def scores_with_nan_as_null() -> dict[str, Column]:
    """Return a ``withColumns`` mapping that replaces NaN with null in the score columns."""
    return {name: nanvl(name, lit(None)) for name in SCORE_COLUMNS.values()}


def short_name(candidate: str) -> str:
    """Return the candidate name used in column and series names, such as ``fine_tuned``."""
    return candidate.removesuffix("_answer")


def candidate_scores() -> dict[str, Column]:
    """Map each candidate to its ``score`` expression, in candidate order."""
    return {candidate: score(candidate) for candidate in CANDIDATES}


def score_differences(
    pairs: Iterable[tuple[str, str]] = CHARTED_PAIRS,
) -> dict[str, Column]:
    """Return score differences keyed by names such as ``fine_tuned_minus_base``."""
    return {
        f"{short_name(a)}_minus_{short_name(b)}": score(a) - score(b) for a, b in pairs
    }


def unpivot_series(
    series: Mapping[str, Column], name_col: str, value_col: str
) -> Column:
    """Unpivot ``series`` into one row per entry, with columns ``name_col`` and ``value_col``."""
    stack_args = [
        arg for label, column in series.items() for arg in (lit(label), column)
    ]
    return stack(lit(len(series)), *stack_args).alias(name_col, value_col)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)
