"""Tests for the external-memory suffix sort and priority queue against Python's own sorting."""

import heapq
import os
import random
import tracemalloc
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from judgeworks.llm.external_memory import ExternalPriorityQueue, Workspace
from judgeworks.llm.induced_sort import iter_suffixes_descending

REPETITIVE_TEXT_STRATEGY = st.lists(
    st.tuples(st.text("abc", max_size=5), st.integers(1, 12)), max_size=8
).map(lambda parts: "".join(part * repeats for part, repeats in parts).encode())


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("spill"))


@settings(deadline=None, max_examples=120, derandomize=True)
@given(
    REPETITIVE_TEXT_STRATEGY | st.binary(),
    st.sampled_from([1, 5, 300]),
    st.sampled_from([1, 2, 7, 1000]),
)
def test_suffix_order_and_lcp_match_naive_sort(folder, text, max_lcp, block_size):
    workspace = Workspace(folder, memory_bytes=64, block=block_size)
    batches = iter_suffixes_descending(
        np.frombuffer(text, np.uint8), 256, max_lcp, workspace
    )
    actual = [pair for positions, lcps in batches for pair in zip(positions, lcps)]
    expected_order = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    assert actual == [
        (b, min(max_lcp, len(os.path.commonprefix([text[a:], text[b:]]))))
        for a, b in pairwise([len(text), *expected_order])
    ]


def test_spilling_to_disk_reduces_peak_memory(folder):
    text = np.random.default_rng(0).integers(0, 4, 60_000, dtype=np.uint8)

    def measure_peak_bytes(workspace):
        tracemalloc.start()
        total = sum(
            int(positions.sum())
            for positions, _ in iter_suffixes_descending(text, 4, 100, workspace)
        )
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert total == sum(range(len(text)))
        return peak

    assert (
        measure_peak_bytes(Workspace(folder, 4096, 512))
        < measure_peak_bytes(Workspace(None, 4096, 512)) / 3
    )


def test_queue_is_stable_across_merges_and_spills(folder):
    rng = random.Random(0)
    queue = ExternalPriorityQueue(
        Workspace(folder, memory_bytes=200, block=8), np.zeros((0, 2), np.int64)
    )
    expected, n_pushed = [], 0
    for step in range(900):
        if step < 400:
            keys = sorted(rng.randrange(40) for _ in range(rng.randint(1, 12)))
            rows = [[key, seq_no] for seq_no, key in enumerate(keys, n_pushed)]
            n_pushed += len(rows)
            queue.push(np.array(rows))
            expected = list(heapq.merge(expected, rows))
        for _ in range(1 if step < 400 else 8):
            popped = queue.pop(rng.randint(1, 5)).tolist()
            assert popped == expected[: len(popped) or 1]
            del expected[: len(popped)]
    assert not expected
