"""Numeric features of a generated answer, computed from its text and its source record.

The features mirror the rubric: coverage of the reference answer, support from the context, and
whether the answer's numbers appear in either. All values range from 0 to roughly 1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    greatest,
    length,
    lit,
    log1p,
    regexp_extract_all,
    size,
    struct,
)

from judgeworks.functions.scores import unpivot_series
from judgeworks.functions.text import distinct_words, has_text
from judgeworks.vocabulary import BASE, FINE_TUNED, SAVED_RECORD_KEY, TEXT_COLUMNS

GENERATED_CANDIDATES = (BASE, FINE_TUNED)

# Scales the log of any text length to at most about 1.
_LOG_SCALE = 20


def compute_answer_features(answers: DataFrame) -> DataFrame:
    """Compute a ``features`` struct for each non-empty generated answer, using the full texts."""
    answer_texts = {
        candidate: col(TEXT_COLUMNS[candidate]) for candidate in GENERATED_CANDIDATES
    }
    record_tokens = {
        "question": distinct_words(col("extracted_question")),
        "reference": distinct_words(col("ckp_answer")),
        "context": distinct_words(col("full_message")),
        "reference_figures": _extract_numbers("ckp_answer"),
        "context_figures": _extract_numbers("full_message"),
    }
    features = {
        "reference_covered": _overlap_ratio("reference", "answer"),
        "in_reference": _overlap_ratio("answer", "reference"),
        "context_covered": _overlap_ratio("context", "answer"),
        "in_context": _overlap_ratio("answer", "context"),
        "question_covered": _overlap_ratio("question", "answer"),
        "figures_covered": _overlap_ratio("reference_figures", "figures"),
        "figures_in_context": _overlap_ratio("figures", "context_figures"),
        "length": log1p(length("text")) / _LOG_SCALE,
        "n_figures": log1p(size("figures")) / _LOG_SCALE,
        "no_reference": (size("reference") == 0).cast("double"),
        "no_context": (size("context") == 0).cast("double"),
    }
    feature_struct = struct(*[value.alias(name) for name, value in features.items()])
    return (
        answers.withColumns(record_tokens)
        .select("*", unpivot_series(answer_texts, "candidate", "text"))
        .filter(has_text("text"))
        .withColumns(
            {"answer": distinct_words(col("text")), "figures": _extract_numbers("text")}
        )
        .select(*SAVED_RECORD_KEY, "candidate", feature_struct.alias("features"))
    )


def _extract_numbers(column: str) -> Column:
    text = coalesce(column, lit(""))
    return array_distinct(regexp_extract_all(text, lit("[0-9]+"), 0))


def _overlap_ratio(source_col: str, target_col: str) -> Column:
    """Return the fraction of tokens in ``source_col`` that also appear in ``target_col``."""
    # Sort the arguments so Spark's subexpression elimination computes each intersection only once.
    intersection = array_intersect(*sorted([source_col, target_col]))
    return size(intersection) / greatest(size(source_col), lit(1))
