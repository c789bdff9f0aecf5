"""Tests for Order MinHash, banded alignment and clustering against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from judgeworks.llm import alignment
from judgeworks.llm.components import connected_components
from judgeworks.llm.corpus import NarrowTables
from judgeworks.llm.near_duplicates import (
    NearDuplicateConfig,
    deduplicate_by_cluster,
    cluster_near_duplicates,
)
from judgeworks.llm.order_minhash import OrderMinHash, Shingles
from judgeworks.runtime.session import session_settings
from tests.llm.corpora import EDGE_CASE_ROWS, apply_random_edits, make_df, prose


def lcs_length(left, right):
    row = np.zeros(len(right) + 1, int)
    for item in left:
        diagonal = row[:-1] + [item == other for other in right]
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], diagonal))
    return int(row[-1])


def brute_force_clusters(rows, are_candidates=lambda a, b: True):
    shingles = {}
    for doc_id, text in rows:
        words = text.lower().split()
        shingles[doc_id] = [
            hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))
        ]
    clusters = {doc_id: doc_id for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if clusters[a] != clusters[b] and 2 * len(set(left) & set(right)) > len(
            set(left)
        ):
            if are_candidates(a, b) and 9 * lcs_length(left, right) >= 4 * len(
                left + right
            ):
                low, high = sorted([clusters[a], clusters[b]])
                clusters = {
                    i: low if label == high else label for i, label in clusters.items()
                }
    return clusters


def band_keys(texts, sketch=OrderMinHash()):
    return sketch.band_keys(Shingles.of(pa.array(texts), sketch.shingle_words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    frequent_text = prose(rng, 110)
    passage = prose(rng, 70)
    edit_chain = [prose(rng, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        *edit_chain,
        *[frequent_text] * 20,
        frequent_text.replace("a", "A").replace(" ", " \t"),
        *(apply_random_edits(rng, frequent_text, rng.randint(1, 5)) for _ in range(50)),
        *(f"{prose(rng, 20)} {passage}" for _ in range(25)),
        *(prose(rng, rng.randint(1, 80)) for _ in range(30)),
        "again and " * 100,
        "again and " * 95,
        "again and " * 40,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_clusters_match_brute_force(spark, rows):
    actual = cluster_near_duplicates(make_df(spark, rows)).collect()
    assert {row.doc_id: row.class_id for row in actual} == brute_force_clusters(rows)
    assert all(row.is_first == (row.doc_id == row.class_id) for row in actual)


def test_splitting_buckets_preserves_clusters(spark, rows, no_broadcast):
    coarse_sketch = OrderMinHash(picks=1, sketches_per_band=1, n_bands=1)
    keys = band_keys([text for _, text in rows], coarse_sketch)
    config = NearDuplicateConfig(sketch=coarse_sketch, block_texts=3)
    actual = cluster_near_duplicates(make_df(spark, rows), config).collect()
    expected = brute_force_clusters(rows, lambda a, b: (keys[a] == keys[b]).any())
    assert {row.doc_id: row.class_id for row in actual} == expected


def test_deduplicates_edge_case_rows_and_very_long_texts(spark):
    rng = random.Random(1)
    long_text = prose(rng, 60_000)
    same_prefix = long_text[:150_000] + prose(rng, 30_000)
    documents = make_df(
        spark,
        [
            (1, long_text),
            (2, apply_random_edits(rng, long_text, 300)),
            (3, same_prefix),
            *EDGE_CASE_ROWS,
        ],
    )
    clusters = cluster_near_duplicates(documents)
    assert clusters.count() == documents.count()
    retained_ids = [
        row.doc_id for row in deduplicate_by_cluster(documents, clusters).collect()
    ]
    assert sorted(retained_ids, key=str) == [1, 3, 9001, 9004, 9005, 9005, None]


def test_sketches_are_order_sensitive_and_find_pairs_at_the_threshold():
    rng = random.Random(2)
    parts = [prose(rng, 200) for _ in range(10)]
    forward, backward = band_keys([" ".join(parts), " ".join(reversed(parts))])
    assert not (forward == backward).any()

    originals = [prose(rng, 94) for _ in range(300)]
    band_matches = band_keys(originals) == band_keys(
        [apply_random_edits(rng, text, 2) for text in originals]
    )
    assert band_matches.any(axis=1).all()
    assert 0.2 < band_matches.mean() < 0.4


def test_banded_alignment_matches_reference_lcs(monkeypatch):
    monkeypatch.setattr(alignment, "_STRIP", 4)
    rng = random.Random(3)
    for _ in range(300):
        left = rng.choices(range(rng.randint(2, 9)), k=rng.randint(1, 40))
        right = [item for item in left if rng.random() < 0.9] + left[
            : rng.randint(1, 6)
        ]
        right.insert(rng.randrange(len(right)), rng.randrange(9))
        max_length = lcs_length(left, right)
        assert alignment.has_alignment(left, right, max_length)
        assert not alignment.has_alignment(left, right, max_length + 1)


def test_connected_components_merges_a_chain_across_partitions(spark):
    ids = random.Random(4).sample(range(60), 60)
    edges = make_df(
        spark, [*zip(ids, ids[1:]), (100, 101), (101, 100)], "a bigint, b bigint"
    )
    endpoints = [expr(f"struct({column} AS id, 0L AS variant)") for column in "ab"]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        roots = connected_components(
            edges.select(endpoints).toDF("node", "root"), NarrowTables(8)
        )
    expected = dict.fromkeys(range(1, 60), 0) | {101: 100}
    assert dict(roots.select("node.id", "root.id").collect()) == expected
