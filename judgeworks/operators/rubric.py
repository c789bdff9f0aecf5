"""Apply the scoring rubric to a detailed judge's per-criterion marks.

Each of the four criteria is worth up to 0.25. The total is their sum, capped by any defects.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    transform,
    when,
)

from judgeworks.functions.scores import valid_score
from judgeworks.vocabulary import CANDIDATES, CRITERIA

# The inclusive upper bounds of bands 1 to 4.
BAND_UPPER_BOUNDS = (0.10, 0.18, 0.23, 0.25)
# The maximum total allowed for an answer with each defect.
DEFECT_CAPS = {"major_error": 0.2, "key_points_missing": 0.5, "minor_omission": 0.8}
# Totals at or above this threshold are reserved for complete answers.
TOP_SCORE_THRESHOLD = 0.9

_SUM_TOLERANCE = 1e-9


def _valid_mark_or_null(mark: Column) -> Column:
    return when(mark.between(0, BAND_UPPER_BOUNDS[-1]), mark)


def _criterion_band(criterion: str) -> Column:
    mark = _valid_mark_or_null(col(criterion))
    return (
        reduce(add, [(mark > bound).cast("int") for bound in BAND_UPPER_BOUNDS[:-1]])
        + 1
    )


def _total_exprs(get_field: Callable[[str], Column]) -> dict[str, Column]:
    raw_total = reduce(
        add, [_valid_mark_or_null(get_field(criterion)) for criterion in CRITERIA]
    )
    cap = least(
        lit(1.0), *[when(get_field(flag), limit) for flag, limit in DEFECT_CAPS.items()]
    )
    total = when(raw_total > cap, cap).otherwise(raw_total)
    return {"raw_total": raw_total, "cap": cap, "total": total}


def _with_totals(marks: DataFrame) -> DataFrame:
    return marks.withColumns(_total_exprs(col))


def explode_candidate_marks(
    replies: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode ``marks`` into rows with ``total`` and ``is_best`` (highest total in the reply)."""
    totals = transform("marks", lambda entry: _total_exprs(entry.getField)["total"])
    exploded = replies.select(
        *passthrough_columns, inline("marks"), array_max(totals).alias("top")
    )
    is_best = col("top") - col("total") <= _SUM_TOLERANCE
    return (
        _with_totals(exploded)
        .withColumn("is_best", is_best)
        .drop("top", "raw_total", "cap")
    )


def rubric_scores(marks: DataFrame) -> DataFrame:
    """Compute the bands, capped total and ``unearned_top`` for each distinct row of marks.

    An out-of-range mark gets a null band and makes the row's total null.
    """
    is_unearned_top = (col("total") >= TOP_SCORE_THRESHOLD - _SUM_TOLERANCE) & (
        _criterion_band("coverage") < len(BAND_UPPER_BOUNDS)
    )
    return _with_totals(marks.distinct()).select(
        "verdict_id",
        "candidate",
        *[
            _criterion_band(criterion).alias(f"{criterion}_band")
            for criterion in CRITERIA
        ],
        "raw_total",
        "cap",
        "total",
        is_unearned_top.eqNullSafe(True).alias("unearned_top"),
    )


def join_marks_to_scores(marks: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Join each distinct row of valid marks to the judge's ``score``, dropping invalid scores."""
    valid_marks = _with_totals(marks).filter(
        col("candidate").isin(*CANDIDATES) & col("raw_total").isNotNull()
    )
    fields = (*CRITERIA, "cap", "total")
    # A single aggregate deduplicates the rows and partitions them by the join key.
    per_verdict = valid_marks.groupBy("verdict_id").agg(
        *[
            F.max(when(col("candidate") == name, col(field))).alias(f"{name}_{field}")
            for name in CANDIDATES
            for field in fields
        ]
    )
    observations = [
        struct(
            lit(candidate).alias("candidate"),
            valid_score(candidate).alias("score"),
            *[col(f"{candidate}_{field}").alias(field) for field in fields],
        )
        for candidate in CANDIDATES
    ]
    return (
        per_verdict.join(verdicts, "verdict_id")
        .select("run_id", inline(array(*observations)))
        .filter(col("score").isNotNull() & col("total").isNotNull())
    )


def rubric_judge_gap(marks: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Measure the gap between judge scores and rubric totals, and count scores above the cap."""
    gap = col("score") - col("total")
    return (
        join_marks_to_scores(marks, verdicts)
        .groupBy("run_id", "candidate")
        .agg(
            count("*").alias("n"),
            avg(gap).alias("mean_gap"),
            avg(F.abs(gap)).alias("mean_abs_gap"),
            count_if(col("score") > col("cap")).alias("n_over_cap"),
        )
    )
