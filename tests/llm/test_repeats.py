"""Tests for suffix-array deduplication against a brute-force sliding-window reference."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from judgeworks.llm import queries
from judgeworks.llm.anchors import Anchoring
from judgeworks.llm.corpus import read_corpus
from judgeworks.llm.external_memory import Workspace
from judgeworks.llm.repeats import cut_repeated_bytes, find_repeats, remove_repeats
from judgeworks.llm.texts import Texts
from tests.llm.corpora import EDGE_CASE_ROWS, make_df, prose


def brute_force_remove_repeats(rows, length):
    """Return the retained bytes and the number of removed spans, keyed by document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = True
            seen.add(data[start : start + length])
        n_spans = np.diff(removed, prepend=False, append=False).sum() // 2
        results[doc_id] = np.frombuffer(data, np.uint8)[~removed].tobytes(), n_spans
    return results


def test_query_matches_brute_force(spark, sample):
    rows = read_corpus(spark, sample.dir).select("doc_id", "text").collect()
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            i,
            sizes[i],
            sizes[i] - len(retained),
            n_spans,
            hashlib.sha256(retained).hexdigest(),
        )
        for i, (retained, n_spans) in brute_force_remove_repeats(rows, 100).items()
    ]
    assert (
        sorted(row[:5] for row in queries.suffix_dedup(spark, sample.dir).collect())
        == expected
    )


@pytest.mark.parametrize("length", [13, 100])
def test_edge_case_texts_match_brute_force_when_shards_spill(
    spark, tmp_path, no_broadcast, length
):
    rng = random.Random(length)
    passage = prose(rng, 60)
    line = "x" + prose(rng, 8)
    texts = [
        *(
            None,
            "",
            "a" * 3000,
            "ab" * 900 + "é",
            "ba" * 70,
            "q" * length,
            "z" * (length + 1),
        ),
        *(passage[:40], passage[40:], passage, passage),
        *("".join(rng.choices("01", k=rng.randint(1, 300))) for _ in range(20)),
        *(
            f"{prose(rng, 9)} {passage[rng.randrange(200) :]} {prose(rng, 9)}"
            for _ in range(20)
        ),
        *(f"{prose(rng, 15)}{line}{prose(rng, 15)}" for _ in range(40)),
    ]
    rows = list(zip(rng.sample(range(-100, 100), len(texts)), texts))
    documents = make_df(spark, rows)
    spill_workspace = Workspace(str(tmp_path), memory_bytes=256, block=97)
    repeats = find_repeats(
        documents, length, shard_bytes=500, workspace=spill_workspace
    )
    actual = {
        r.doc_id: (r.kept, len(r.spans))
        for r in cut_repeated_bytes(documents, repeats).collect()
    }
    assert actual == brute_force_remove_repeats(rows, length)
    assert not list(tmp_path.iterdir())


def test_handles_edge_case_rows_and_split_multibyte_characters(spark):
    passage = prose(random.Random(0), 30)
    # "é" and "è" share their first byte, so the repeat ends inside a character.
    rows = [(1, passage + "é"), (1, passage + "é"), (2, f"<{passage}è>"), (3, passage)]
    documents = make_df(spark, [*rows, (None, "#" + passage), *EDGE_CASE_ROWS])
    actual = remove_repeats(documents, find_repeats(documents)).collect()
    expected = [*rows[:2], (2, "<>"), (None, "#"), *EDGE_CASE_ROWS]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_line_shared_by_all_documents_does_not_skew_anchors():
    rng = random.Random(1)
    line = prose(rng, 20)[:70]
    texts = Texts.of(
        pa.array([prose(rng, 30) + line + prose(rng, 30) for _ in range(600)])
    )

    def max_group_size(sample):
        anchors = Anchoring.from_sample(sample, 100).segments(texts).anchor
        return np.unique(anchors, return_counts=True)[1].max()

    assert max_group_size(Texts.of(pa.array([""]))) > 300
    assert max_group_size(texts) < 10
