"""Line-level quality filter: label lines as content or boilerplate and flag documents to keep.

A conditional random field (CRF) classifies each line from its own features and its neighbours, so a
short line is kept within prose but dropped within a menu. Labelling is one pass with no shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    floor,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from judgeworks.llm.chain_crf import ChainCrf, fit_chain_crf
from judgeworks.llm.corpus import balanced_sample, store
from judgeworks.llm.surface import compute_line_stats, compute_surface_features
from judgeworks.llm.texts import (
    Texts,
    split_into_blocks,
    sizes_to_bounds,
    group_sums,
    matrix_to_list_column,
    map_blocks,
    list_column_to_matrix,
    bounds_to_group_ids,
    prepare_workers,
    sanitised_text,
)

_COUNT_COLUMNS = {
    "n_words": "words",
    "word_chars": "word_chars",
    "n_symbols": "symbols",
    "n_dup_lines": "dup_lines",
    "n_repeat_words": "repeat_words",
    "n_lines": "lines",
}
_LINES_PER_RUN = 4
_DOCUMENTS_PER_EXAMPLE = 3


def build_spliced_examples(
    documents: DataFrame, ratings: DataFrame, max_documents: int = 2000
) -> DataFrame:
    """Build line-labelled training examples from document-level ratings ``(doc_id, quality)``.

    Lines are labelled as content if quality is 1 and as boilerplate if it is 0. Short runs of lines
    from at most ``max_documents`` documents are interleaved so that the model sees label
    transitions. For duplicate ids only the minimum text is used, which preserves that limit.
    Returns ``(text, is_content)``, the input schema of ``fit_line_model``.
    """
    valid_ratings = ratings.filter(col("quality").isin(0, 1))
    sampled_ratings = store(
        balanced_sample(valid_ratings, "quality", max_documents), "rated"
    )
    n_examples = sampled_ratings.count() // _DOCUMENTS_PER_EXAMPLE + 1
    run_hash = xxhash64("doc_id", floor(col("number") / _LINES_PER_RUN))
    line_struct = struct(
        run_hash, "number", "line", (col("quality") == 1).alias("is_content")
    )
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_ratings.distinct()), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .select(
            "doc_id", "quality", posexplode(split("text", "\n")).alias("number", "line")
        )
        .groupBy(pmod(run_hash, lit(n_examples)))
        .agg(sort_array(collect_list(line_struct)).alias("lines"))
        .select(array_join("lines.line", "\n").alias("text"), "lines.is_content")
    )


def fit_line_model(examples: DataFrame, max_lines: int = 20_000) -> ChainCrf | None:
    """Fit the line classifier on ``(text, is_content)`` rows with one boolean label per line.

    At most ``max_lines`` lines are collected as feature vectors. Examples with a missing label are
    skipped. Returns None unless both classes are present.
    """
    has_all_labels = size(array_compact("is_content")) == size(split("text", "\n"))
    valid_examples = examples.filter(has_all_labels & col("text").isNotNull()).select(
        xxhash64("text", "is_content").alias("example"), "text", "is_content"
    )
    schema = "example bigint, number bigint, features array<double>, is_content boolean"
    lines = map_blocks(valid_examples, _extract_labelled_lines, schema)
    sample = lines.distinct().orderBy("example", "number").limit(max_lines).toArrow()
    labels = sample["is_content"].to_numpy().astype(np.int64)
    if len(np.unique(labels)) < 2:
        return None
    _, sizes = np.unique(sample["example"].to_numpy(), return_counts=True)
    return fit_chain_crf(
        list_column_to_matrix(sample["features"]), labels, sizes_to_bounds(sizes)
    )


def label_lines(
    documents: DataFrame,
    model: ChainCrf | None,
    min_content_share: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Label the lines of each ``(doc_id, text)`` row and evaluate the quality rules.

    Returns ``doc_id`` and these columns:

    - ``n_words``: number of words, delimited by ASCII whitespace;
    - ``word_chars``: number of code points in those words;
    - ``n_symbols``: number of characters in ``#*$%&|<>``;
    - ``n_lines``: number of lines containing a word;
    - ``n_dup_lines``: number of those lines that duplicate an earlier line;
    - ``n_repeat_words``: number of words in word trigrams that occur more than once;
    - ``boilerplate_lines``: 0-based indices of the boilerplate lines;
    - ``content_share``: fraction of word characters outside boilerplate lines;
    - ``base_failed``: whether there are too few words or too many repeated words;
    - ``kept``: whether the base rules pass and ``content_share`` reaches ``min_content_share``.

    Produces one row per input row, including rows with null or duplicate ids. A null or blank text
    has zero counts and fails. If ``model`` is None, every line is treated as content.
    """

    def label_block(block: pa.RecordBatch) -> Sequence:
        line_stats = compute_line_stats(Texts.of(block["text"]))
        totals = line_stats.totals()
        is_content = np.ones(len(line_stats.numbers), bool)
        if model is not None:
            is_content = (
                model.decode(
                    compute_surface_features(line_stats.counts), line_stats.bounds
                )
                == 1
            )
        content_chars = group_sums(
            line_stats.counts["word_chars"] * is_content, line_stats.bounds
        )
        boilerplate_bounds = sizes_to_bounds(group_sums(~is_content, line_stats.bounds))
        return [
            block["doc_id"],
            *(totals[name] for name in _COUNT_COLUMNS.values()),
            content_chars / np.maximum(totals["word_chars"], 1),
            pa.ListArray.from_arrays(
                boilerplate_bounds, line_stats.numbers[~is_content]
            ),
        ]

    count_fields = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    schema = f"doc_id bigint, {count_fields}, content_share double, boilerplate_lines array<bigint>"
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    failed = (col("n_words") < min_words) | is_repetitive
    return map_blocks(
        documents.select("doc_id", "text"), label_block, schema
    ).withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (col("content_share") >= min_content_share),
        }
    )


def strip_boilerplate(documents: DataFrame, model: ChainCrf | None) -> DataFrame:
    """Remove boilerplate lines from ``text``, preserving all rows and columns.

    Removes the lines reported by ``label_lines``. Lines without words are kept, so null and blank
    texts are unchanged. If ``model`` is None, the input is returned as is. Requires no shuffle.
    """
    if model is None:
        return documents
    prepare_workers(documents.sparkSession)

    @arrow_udf("string")
    def extract_content(text: pa.Array) -> pa.Array:
        blocks = split_into_blocks([pa.record_batch({"text": text})])
        return pa.concat_arrays(
            [_keep_content_lines(block["text"], model) for block in blocks]
        )

    return documents.withColumn(
        "text", when(col("text").isNotNull(), extract_content(sanitised_text()))
    )


def _keep_content_lines(column: pa.Array, model: ChainCrf) -> pa.Array:
    line_stats = compute_line_stats(Texts.of(column))
    is_content = (
        model.decode(compute_surface_features(line_stats.counts), line_stats.bounds)
        == 1
    )
    all_lines = pc.split_pattern(column, "\n")
    offsets = all_lines.offsets.to_numpy()
    keep_mask = np.ones(offsets[-1], bool)
    keep_mask[offsets[bounds_to_group_ids(line_stats.bounds)] + line_stats.numbers] = (
        is_content
    )
    bounds = sizes_to_bounds(group_sums(keep_mask, offsets))
    return pc.binary_join(
        pa.ListArray.from_arrays(bounds, all_lines.values.filter(keep_mask)), "\n"
    )


def _extract_labelled_lines(block: pa.RecordBatch) -> Sequence:
    line_stats = compute_line_stats(Texts.of(block["text"]))
    example_indices = bounds_to_group_ids(line_stats.bounds)
    labels = block["is_content"]
    return [
        block["example"].take(example_indices),
        line_stats.numbers,
        matrix_to_list_column(compute_surface_features(line_stats.counts)),
        labels.values.take(
            labels.offsets.to_numpy()[example_indices] + line_stats.numbers
        ),
    ]
