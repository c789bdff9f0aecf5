"""Section extraction, indexing, selection and validation for question records."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, regexp_replace, size, when

from judgeworks.functions import sections
from judgeworks.functions.record_lines import decode_record, is_blank
from judgeworks.functions.sections import DEFAULT_MARKERS, SectionMarkers
from judgeworks.functions.text import substring_before, has_text
from judgeworks.operators.joins import attach_details, join_lookup
from judgeworks.operators.ordering import place, with_row_position
from judgeworks.vocabulary import ANSWER_COLUMNS


def prepare_records(
    records: DataFrame, markers: SectionMarkers = DEFAULT_MARKERS
) -> DataFrame:
    """Add a column for each record section, preserving all existing rows and columns."""
    messages = col("messages")
    text = sections.prompt_text(messages)
    return records.withColumns(
        {
            "extracted_question": sections.question(messages, markers),
            "prompt": sections.extract_instruction(text, markers),
            "full_message": sections.extract_model_input(text, markers),
            "poka_chunks": sections.context(text, markers),
            "full_ft_answer": sections.prior_answer(text, markers),
            "ckp_answer": col("reference_answer.answer"),
        }
    )


def with_blank_answers(records: DataFrame) -> DataFrame:
    """Initialize both answer columns to empty strings, their value before inference."""
    return records.withColumns({name: lit("") for name in ANSWER_COLUMNS})


def audit_layout(
    records: DataFrame,
    by: Sequence[str] = ("dataset_id",),
    markers: SectionMarkers = DEFAULT_MARKERS,
) -> DataFrame:
    """Count records by each layout defect that would drop a section. A record can have several."""
    text = sections.prompt_text(col("messages"))
    has_prior = text.contains(markers.prior_answer)
    defects = {
        "n_not_one_message": ~size("messages").eqNullSafe(1),
        "n_no_input": ~text.contains(markers.question),
        "n_no_question": ~sections.has_question(text, markers),
        "n_no_prior": ~has_prior,
        "n_no_context": ~text.contains(markers.context),
        "n_context_first": has_prior
        & substring_before(text, markers.prior_answer).contains(markers.context),
        "n_no_reference": ~has_text("reference_answer.answer"),
    }
    flags = records.select(
        *by, *[condition.alias(name) for name, condition in defects.items()]
    )
    return flags.groupBy(*by).agg(
        count("*").alias("n_records"),
        *[count_if(name).alias(name) for name in defects],
        count_if(~reduce(or_, map(col, defects))).alias("n_clean"),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Report which files would fail a strict load, given ``(file_name, line_no, line_text)``."""
    text = regexp_replace("line_text", r"[\r\n]", " ")
    decoded = lines.select(
        "file_name",
        "line_no",
        is_blank(text).alias("blank"),
        decode_record(text).alias("record"),
    )
    is_incomplete = (
        sections.first_content(col("record.messages")).isNull()
        | col("record.reference_answer.answer").isNull()
    )
    classified = decoded.withColumn(
        "kind",
        when(col("blank"), "blank")
        .when(col("record.status") != "ok", col("record.status"))
        .when(is_incomplete, "incomplete")
        .otherwise("good"),
    )
    kinds = ("blank", "bad_json", "bad_schema", "incomplete", "good")
    is_malformed = col("kind").isin("bad_json", "bad_schema")
    return (
        classified.groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            *[count_if(col("kind") == kind).alias(f"n_{kind}") for kind in kinds],
            F.min(when(is_malformed, col("line_no"))).alias("first_bad_line"),
        )
        .withColumn("loadable", col("first_bad_line").isNull())
    )


def index_records(records: DataFrame) -> DataFrame:
    """Add ``record_index``, the dense per-dataset position that identifies a record in results."""
    return with_row_position(records, ["dataset_id"], "record_id", "record_index")


def lookup_records(records: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Fetch the records at the given positions of every dataset.

    Only ids are sorted. For small positions, the window group limit lets each task emit only its
    lowest ids.
    """
    ids = records.select("dataset_id", "record_id")
    limit = max(positions, default=0) + 1
    if limit <= int(
        records.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = ids.withColumn("place", place(["dataset_id"], "record_id"))
        index = (col("place") - 1).cast("bigint").alias("record_index")
        indexed = ranked.filter(col("place") <= limit).select(*ids.columns, index)
    else:
        indexed = index_records(ids)
    selected = indexed.filter(col("record_index").isin(*positions))
    return attach_details(selected, records.drop("dataset_id"), ["record_id"])


def limit_records(
    indexed: DataFrame, max_records: int | None, by: Sequence[str] = ("dataset_id",)
) -> DataFrame:
    """Keep the first ``max_records`` of each dataset, by ``record_index``.

    ``None`` and 0 keep all records; a negative number drops that many from the end.
    """
    if not max_records:
        return indexed
    if max_records > 0:
        return indexed.filter(col("record_index") < max_records)
    end_indices = indexed.groupBy(*by).agg(
        _end_index(lit(max_records), count("*")).alias("_end")
    )
    return _filter_before_end_index(indexed, end_indices, by)


def select_run_records(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Join each run to the indexed records selected by its ``max_records`` setting."""
    dataset_sizes = records.groupBy("dataset_id").agg(count("*").alias("n_records"))
    end_indices = runs.join(dataset_sizes, "dataset_id").select(
        "run_id",
        "dataset_id",
        _end_index(col("max_records"), col("n_records")).alias("_end"),
    )
    return _filter_before_end_index(index_records(records), end_indices, ["dataset_id"])


def _end_index(max_records: Column, n_records: Column) -> Column:
    return (
        when(max_records > 0, max_records)
        .when(max_records < 0, n_records + max_records)
        .otherwise(n_records)
    )


def _filter_before_end_index(
    indexed: DataFrame, end_indices: DataFrame, by: Sequence[str]
) -> DataFrame:
    joined = join_lookup(indexed, end_indices, by, "record_index")
    return joined.filter(col("record_index") < col("_end")).drop("_end")
