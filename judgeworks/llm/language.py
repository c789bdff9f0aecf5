"""Language identification by compression: predict the language whose model needs the fewest bits.

Spark counts byte n-grams over a bounded sample. The fitted context trees are broadcast, and each
full text is scored against all of them in one pass without a shuffle. Scoring is case-insensitive.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, struct, when

from judgeworks.llm.context_tree import MAX_ORDER, ContextTree, extract_ngrams
from judgeworks.llm.corpus import balanced_sample
from judgeworks.llm.texts import (
    Batches,
    Texts,
    split_into_blocks,
    group_sums,
    map_arrow_columns,
    prepare_workers,
    sanitised_text,
)

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        ngram_indices, unique_ngrams = pd.factorize(
            extract_ngrams(texts, self.order), size_hint=1 << 14
        )
        bits_by_language = (
            tree.bits(unique_ngrams).take(ngram_indices) for tree in self.trees.values()
        )
        return np.column_stack(
            [group_sums(bits, texts.offsets) for bits in bits_by_language]
        )


def fit_language_model(
    documents: DataFrame,
    order: int = 3,
    max_documents: int = 8000,
    max_ngrams: int = 2_000_000,
) -> LanguageModel:
    """Fit a model on ``(doc_id, text, lang)`` with contexts of up to ``order`` bytes.

    Samples at most ``max_documents`` whole documents, roughly balanced across languages, and keeps
    at most the ``max_ngrams`` most frequent n-grams, at about 50 bytes each. Rows with a null in
    any of the three columns are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}.")

    def count_ngrams(batches: Batches) -> Iterator[Sequence]:
        for block in split_into_blocks(batches, 4 << 20):
            for lang in block["lang"].unique():
                texts = _to_lowercase_texts(
                    block["text"].filter(pc.equal(block["lang"], lang))
                )
                ngrams, counts = np.unique(
                    extract_ngrams(texts, order), return_counts=True
                )
                yield [pa.repeat(lang, len(ngrams)), ngrams, counts]

    sample_keys_df = broadcast(balanced_sample(documents, "lang", max_documents))
    sample_df = documents.join(sample_keys_df, ["doc_id", "lang"], "left_semi").select(
        "lang", sanitised_text()
    )
    ngram_counts = (
        map_arrow_columns(sample_df, count_ngrams, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "lang", "gram")
        .limit(max_ngrams)
        .toArrow()
        .to_pandas()
    )
    trees = {
        lang: ContextTree(rows["gram"].to_numpy(), rows["n"].to_numpy(), order)
        for lang, rows in ngram_counts.groupby("lang")
    }
    return LanguageModel(trees, order)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each ``(doc_id, text)`` row.

    Returns ``doc_id``, ``lang_pred``, ``score`` (its posterior probability under a uniform prior)
    and ``bits_per_byte`` under that language's model. Ties go to the language that sorts first. A
    text that is null or has no letters gets ``und`` with score 0 and null bits, as does every text
    if the model has no languages. There is one output row per input row, even for null or
    duplicate ids.
    """
    return documents.select(
        "doc_id", _predict_language(documents, model).alias("guess")
    ).select("doc_id", "guess.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.9,
    max_bits_per_byte: float = 7.0,
) -> DataFrame:
    """Keep the rows confidently identified as one of ``languages``, preserving all columns.

    ``languages`` defaults to every language in the model. Texts that exceed ``max_bits_per_byte``
    even under the best model are dropped, and ``und`` is always dropped.
    """
    allowed_languages = list(model.trees if languages is None else languages)
    is_accepted = (
        col("guess.lang_pred").isin(
            [lang for lang in allowed_languages if lang != UNDETERMINED]
        )
        & (col("guess.score") >= min_score)
        & (col("guess.bits_per_byte") <= max_bits_per_byte)
    )
    predictions_df = documents.select(
        struct("*").alias("row"), _predict_language(documents, model).alias("guess")
    )
    return predictions_df.where(is_accepted).select("row.*")


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    prepare_workers(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict_udf(text: pa.Array) -> pa.Array:
        blocks = split_into_blocks([pa.record_batch({"text": text})])
        return pa.concat_arrays(
            [
                _predict_language_batch(block["text"], broadcast_model.value)
                for block in blocks
            ]
        )

    return predict_udf(when(col("text").rlike(r"\p{L}"), sanitised_text()))


def _predict_language_batch(column: pa.Array, model: LanguageModel) -> pa.StructArray:
    texts = _to_lowercase_texts(column)
    n_bytes = np.diff(texts.offsets)
    bits = model.code_lengths(texts) if model.trees else np.zeros((len(column), 1))
    is_undetermined = (n_bytes == 0) | (not model.trees)
    min_bits = bits.min(axis=1)
    labels = pa.array([UNDETERMINED, *model.trees])
    fields = {
        "lang_pred": labels.take(np.where(is_undetermined, 0, bits.argmin(axis=1) + 1)),
        "score": pa.array(
            np.where(
                is_undetermined, 0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            )
        ),
        "bits_per_byte": pa.array(
            min_bits / np.maximum(n_bytes, 1), mask=is_undetermined
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _to_lowercase_texts(column: pa.Array) -> Texts:
    return Texts.of(pc.utf8_lower(column))
