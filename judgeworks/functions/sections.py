"""Column functions that extract prompt sections and build the judge's input.

A prompt is an instruction followed by a question, a prior answer and the context, each introduced
by a marker. Markers are case-sensitive and only the first occurrence is used.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    left,
    length,
    lit,
    size,
    when,
)

from judgeworks.functions.text import (
    substring_after,
    substring_before,
    substring_from,
    strip,
)


@dataclass(frozen=True)
class SectionMarkers:
    """Headings that delimit a prompt's sections. The defaults match existing record files."""

    question: str = "Question:"
    question_end: str = "\nAnswer"
    prior_answer: str = "Answer from the finetuning:"
    context: str = "Relevant Information Chunks::"


DEFAULT_MARKERS = SectionMarkers()


def first_content(messages: Column) -> Column:
    """Return the content of the first message, or null if there is none."""
    return get(messages, 0)["content"]


def prompt_text(messages: Column) -> Column:
    """Return the prompt to parse: the first message's content, or ``''`` if it is missing."""
    return coalesce(first_content(messages), lit(""))


def has_question(text: Column, markers: SectionMarkers = DEFAULT_MARKERS) -> Column:
    """Return whether the question marker ends a line and an answer heading appears after it."""
    return substring_after(text, markers.question + "\n").contains(markers.question_end)


def question(messages: Column, markers: SectionMarkers = DEFAULT_MARKERS) -> Column:
    """Extract the question, or null if it is not delimited or there are multiple messages."""
    text = prompt_text(messages)
    section = substring_before(
        substring_after(text, markers.question + "\n"), markers.question_end
    )
    return when((size(messages) == 1) & has_question(text, markers), strip(section))


def extract_instruction(
    text: Column, markers: SectionMarkers = DEFAULT_MARKERS
) -> Column:
    """Extract the text before the question marker, or ``''`` if the marker is missing."""
    instruction = strip(substring_before(text, markers.question))
    return when(text.contains(markers.question), instruction).otherwise("")


def extract_model_input(
    text: Column, markers: SectionMarkers = DEFAULT_MARKERS
) -> Column:
    """Extract the answering models' input: everything from the question marker onward."""
    return strip(substring_from(text, markers.question))


def context(text: Column, markers: SectionMarkers = DEFAULT_MARKERS) -> Column:
    """Extract the context section, or ``''`` if it is missing."""
    return strip(substring_after(text, markers.context))


def prior_answer(text: Column, markers: SectionMarkers = DEFAULT_MARKERS) -> Column:
    """Extract the prior answer, between its marker and the context marker.

    If there is no context marker, the last character is dropped to match existing saved results.
    """
    head = when(
        text.contains(markers.context), substring_before(text, markers.context)
    ).otherwise(left(text, length(text) - 1))
    return strip(substring_after(head, markers.prior_answer))


def labelled(**fields: Column) -> Column:
    """Concatenate ``label: value`` pairs with no separator, rendering nulls as ``None``."""
    parts = []
    for label, value in fields.items():
        parts += [lit(f"{label}: "), coalesce(value, lit("None"))]
    return concat(*parts)


def judge_input(ft_answer: Column, base_answer: Column) -> Column:
    """Build the three-way judge's user message. Requires the record's section columns."""
    return labelled(
        question=col("extracted_question"),
        reference_answer=col("ckp_answer"),
        base_answer=base_answer,
        fine_tuned_answer=ft_answer,
        context=col("full_message"),
    )


def build_pairwise_input(generated_answer: Column) -> Column:
    """Build the pairwise judge's user message. Requires the record's section columns."""
    return labelled(
        question=col("extracted_question"),
        reference_answer=col("ckp_answer"),
        generated_answer=generated_answer,
    )
