"""Lexical checks of whether answers are grounded in their input, without a judge model."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    translate,
    try_divide,
)

from judgeworks.functions.scores import unpivot_series
from judgeworks.functions.text import has_text
from judgeworks.vocabulary import SAVED_RECORD_KEY, TEXT_COLUMNS


def audit_grounding(answers: DataFrame) -> DataFrame:
    """Measure each answer's trigram overlap with ``full_message`` and list its unsupported numbers.

    Word trigrams (``phrases``) are ASCII-lowercased. Numbers (``figures``) are compared as strings,
    so ``1,250`` does not match ``1250``. Each input is tokenized once for all three of its answers,
    and no shuffle is needed.
    """
    source = coalesce("full_message", lit(""))
    answer = col("answer")
    texts = {candidate: col(name) for candidate, name in TEXT_COLUMNS.items()}
    candidates = unpivot_series(texts, "candidate", "answer")
    n_supported = size(array_intersect("source_phrases", "phrases")).cast("bigint")
    unsupported_numbers = sort_array(array_except("figures", "source_figures"))
    return (
        answers.withColumn("source_phrases", _extract_trigrams(source))
        .withColumn("source_figures", _extract_numbers(source))
        .select(*SAVED_RECORD_KEY, "source_phrases", "source_figures", candidates)
        .filter(has_text("answer"))
        .withColumn("phrases", array_distinct(_extract_trigrams(answer)))
        .withColumn("figures", array_distinct(_extract_numbers(answer)))
        .select(
            *SAVED_RECORD_KEY,
            "candidate",
            size("phrases").cast("bigint").alias("n_phrases"),
            n_supported.alias("n_supported"),
            try_divide(n_supported, size("phrases")).alias("support"),
            size("figures").cast("bigint").alias("n_figures"),
            array_join(unsupported_numbers, " ").alias("unsupported_figures"),
        )
    )


def _extract_trigrams(text: Column) -> Column:
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    normalized = regexp_replace(
        concat(lit(" "), lowercased), r"[^\p{L}\p{M}\p{N}]+", " "
    )
    return regexp_extract_all(normalized, lit(r" (?=([^ ]++ [^ ]++ [^ ]++))"), 1)


def _extract_numbers(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"[0-9]++(?:[.,][0-9]++)*+"), 0)
