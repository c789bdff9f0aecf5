"""Quality classifier: a Bradley-Terry model trained on pairwise document preferences.

A document's *strength* is a weighted sum of its features, and document ``a`` is preferred to ``b``
with probability ``sigmoid(strength(a) - strength(b))``. The texts are scanned once; all later steps
use the materialised features.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    row_number,
    tanh,
    when,
    xxhash64,
    zip_with,
)

from judgeworks.llm.corpus import balanced_sample, store
from judgeworks.llm.fitting import fit_logistic
from judgeworks.llm.surface import compute_line_stats, compute_surface_features
from judgeworks.llm.texts import (
    Texts,
    matrix_to_list_column,
    map_blocks,
    list_column_to_matrix,
)
from judgeworks.operators.ordering import with_prefix_sum


def compute_text_features(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, features)`` with the document-level surface features of each row."""

    def extract_features(block: pa.RecordBatch) -> Sequence:
        totals = compute_line_stats(Texts.of(block["text"])).totals()
        return [
            block["doc_id"],
            matrix_to_list_column(compute_surface_features(totals)),
        ]

    texts = documents.select("doc_id", "text")
    return map_blocks(texts, extract_features, "doc_id bigint, features array<double>")


def preferences_from_ratings(
    ratings: DataFrame, max_documents: int = 10_000, pairs_per_document: int = 4
) -> DataFrame:
    """Convert binary ratings ``(doc_id, quality)`` into preference pairs ``(winner_id, loser_id)``.

    Samples at most ``max_documents`` rated documents. Each is paired with ``pairs_per_document``
    documents of the opposite rating, chosen by hash, so the number of pairs grows linearly rather
    than quadratically with the sample size.
    """
    sample = balanced_sample(
        ratings.filter(col("quality").isin(0, 1)), "quality", max_documents
    )
    row_index = row_number().over(Window.partitionBy("quality").orderBy("doc_id")) - 1
    indexed = store(sample.withColumn("seat", row_index), "rated")
    is_positive = col("quality") == 1
    n_positive, n_negative = indexed.agg(
        count_if(is_positive), count_if(~is_positive)
    ).first()
    n_opposite = when(is_positive, max(n_negative, 1)).otherwise(max(n_positive, 1))
    pair_indices = [
        pmod(xxhash64("doc_id", lit(i)), n_opposite) for i in range(pairs_per_document)
    ]
    anchors = indexed.select(
        "doc_id", "quality", explode(array(*pair_indices)).alias("seat")
    )
    opposite_lookup = indexed.select(
        col("doc_id").alias("rival_id"), (1 - col("quality")).alias("quality"), "seat"
    )
    return anchors.join(broadcast(opposite_lookup), ["quality", "seat"]).select(
        when(is_positive, col("doc_id")).otherwise(col("rival_id")).alias("winner_id"),
        when(is_positive, col("rival_id")).otherwise(col("doc_id")).alias("loser_id"),
    )


def fit_strength(
    features: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 40_000,
    penalty: float = 1.0,
) -> Column:
    """Fit on ``(winner_id, loser_id)`` and return the strength as an expression over ``features``.

    The weights minimise the logistic loss on the feature differences of at most ``max_pairs``
    pairs. Pairs that reference an unknown document are skipped; with no pairs the strength is 0.
    """
    pair_cols = ["winner_id", "loser_id"]
    sample = (
        preferences.select(pair_cols)
        .orderBy(xxhash64(*pair_cols), *pair_cols)
        .limit(max_pairs)
    )
    pairs = store(sample, "preferences")
    doc_features = _get_sample_features(
        features, pairs.select(explode(array(*pair_cols)).alias("doc_id"))
    )
    differences = (
        pairs.join(broadcast(doc_features.toDF("winner_id", "won")), "winner_id")
        .join(broadcast(doc_features.toDF("loser_id", "lost")), "loser_id")
        .select(
            *pair_cols, zip_with("won", "lost", lambda x, y: x - y).alias("difference")
        )
        .toArrow()
        .sort_by([(name, "ascending") for name in pair_cols])
    )
    if not len(differences):
        return lit(0.0)
    weights = fit_logistic(
        list_column_to_matrix(differences["difference"]),
        np.ones(len(differences)),
        penalty,
    )
    return sum(
        col("features")[index] * weight for index, weight in enumerate(weights.tolist())
    )


def fit_probability(
    features: DataFrame,
    strength: Column,
    ratings: DataFrame,
    max_documents: int = 10_000,
) -> Column:
    """Calibrate ``strength`` into the probability of a rating of 1 using Platt scaling.

    Pairs determine only differences in strength, so the absolute level is fitted on a uniform
    sample of at most ``max_documents`` ratings. With no ratings the probability is 0.5.
    """
    valid_ratings = ratings.filter(col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    sampled_ratings = valid_ratings.orderBy(xxhash64("doc_id"), "quality").limit(
        max_documents
    )
    sample = (
        _get_sample_features(features, sampled_ratings)
        .join(broadcast(sampled_ratings), "doc_id")
        .select(strength.alias("strength"), "quality")
        .toArrow()
        .sort_by([("strength", "ascending"), ("quality", "ascending")])
    )
    is_positive = sample["quality"].to_numpy() == 1
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    inputs = np.column_stack([sample["strength"].to_numpy(), np.ones(len(sample))])
    slope, intercept = fit_logistic(inputs, targets, penalty=1e-3).tolist()
    return (1 + tanh((strength * slope + intercept) / 2)) / 2


def mark_above_quantile(scored: DataFrame, quantile: float) -> DataFrame:
    """Add ``above_quantile``, true where ``strength`` is at or above the exact ``quantile``.

    At most a fraction ``quantile`` of the rows falls below the threshold; ties count as above.
    """
    if not 0 <= quantile < 1:
        raise ValueError("The quantile must be at least 0 and below 1.")
    n_below = math.floor(quantile * scored.count())
    counts = scored.groupBy("strength").agg(count("*").alias("n"))
    ranked = with_prefix_sum(counts, [], [asc("strength")], col("n"), "n_weaker")
    threshold = (
        ranked.filter(col("n_weaker") <= n_below).agg(F.max("strength")).first()[0]
    )
    return scored.withColumn("above_quantile", col("strength") >= lit(threshold))


def rank_documents(
    documents: DataFrame,
    ratings: DataFrame,
    preferences: DataFrame | None = None,
    quantile: float = 0.1,
) -> DataFrame:
    """Score ``(doc_id, text)`` rows and flag those outside the bottom ``quantile``.

    ``preferences`` defaults to pairs sampled from ``ratings``. Returns ``doc_id``, ``strength``,
    ``score`` (the probability of a rating of 1) and ``above_quantile``. Produces one row per input
    row, including rows with null or duplicate ids. A null text is scored as an empty one. With no
    training data, all rows tie and are flagged as above the quantile.
    """
    features = store(compute_text_features(documents), "features")
    if preferences is None:
        preferences = preferences_from_ratings(ratings)
    strength = fit_strength(features, preferences)
    score = fit_probability(features, strength, ratings)
    scored = features.select("doc_id", strength.alias("strength"), score.alias("score"))
    return mark_above_quantile(scored, quantile)


def _get_sample_features(features: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the features for the ids in a bounded sample, deduplicated to one row per id."""
    matched = features.join(broadcast(sample.select("doc_id")), "doc_id", "left_semi")
    return matched.groupBy("doc_id").agg(F.min("features").alias("features"))
