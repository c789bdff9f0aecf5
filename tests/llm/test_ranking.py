"""Tests for the pairwise ranker: held-out accuracy, weight recovery and exact quantiles."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from judgeworks.llm import queries
from judgeworks.llm.corpus import read_corpus
from judgeworks.llm.ranking import (
    fit_strength,
    mark_above_quantile,
    preferences_from_ratings,
)
from tests.llm.corpora import make_df


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    labels = read_corpus(spark, sample.dir, "labels")
    scored = queries.quality_ranking(spark, sample.dir)
    rows = scored.join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.97
    )

    is_held_out = col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    flipped = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample.dir}/documents.parquet")
    rescored = queries.quality_ranking(spark, str(tmp_path))
    assert sorted(rescored.collect()) == sorted(scored.collect())


def test_weights_are_recovered_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 2))
    true_strengths = features @ [2.0, -1.0]
    comparisons = rng.integers(0, 200, (8000, 2))
    swap_mask = (
        rng.logistic(size=8000)
        > true_strengths[comparisons[:, 0]] - true_strengths[comparisons[:, 1]]
    )
    comparisons[swap_mask] = comparisons[swap_mask, ::-1]
    features_df = make_df(
        spark, enumerate(features.tolist()), "doc_id bigint, features array<double>"
    )
    rows_with_unmatched_ids = [*comparisons.tolist(), (None, 1), (1, 999)]
    pairs = make_df(spark, rows_with_unmatched_ids, "winner_id bigint, loser_id bigint")
    actual = (
        features_df.orderBy("doc_id").select(fit_strength(features_df, pairs)).collect()
    )
    assert [row[0] for row in actual] == pytest.approx(true_strengths, abs=0.4)


def test_preference_pairs_are_bounded_and_prefer_the_higher_rating(spark):
    rows = [*((i, int(i >= 10)) for i in range(100)), (100, None), (None, 1), (101, 7)]
    pairs = preferences_from_ratings(
        make_df(spark, rows, "doc_id bigint, quality int")
    ).collect()
    assert len(pairs) == 400
    assert all(pair.loser_id < 10 <= pair.winner_id < 100 for pair in pairs)


@pytest.mark.parametrize(
    ("quantile", "n_above"), [(0, 10), (0.1, 9), (0.3, 9), (0.4, 6)]
)
def test_quantile_threshold_does_not_split_ties(spark, quantile, n_above):
    scored = make_df(
        spark, [(float(x),) for x in (0, 1, 1, 1, 2, 3, 4, 5, 6, 7)], "strength double"
    )
    assert (
        mark_above_quantile(scored, quantile).filter("above_quantile").count()
        == n_above
    )
