"""Tests for slot table balance and stability, and a write/read round trip of the shards."""

from collections import Counter

import pytest

from judgeworks.llm.sharding import (
    assign_shards,
    build_slot_table,
    make_shard_names,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_df


def test_slots_are_balanced_and_few_move_when_a_shard_is_added():
    before = build_slot_table(make_shard_names(20))
    after = build_slot_table(make_shard_names(21))
    assert max(Counter(before).values()) - min(Counter(before).values()) == 1
    assert before == build_slot_table(make_shard_names(20)[::-1])
    n_unnecessary_moves = sum(
        old != new != "shard-00020" for old, new in zip(before, after)
    )
    assert n_unnecessary_moves < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "n_slots"), [("", 7), ("aa", 7), ("ab", 9), ("abc", 2)]
)
def test_build_slot_table_rejects_invalid_arguments(shards, n_slots):
    with pytest.raises(ValueError):
        build_slot_table(list(shards), n_slots)


def test_every_row_is_written_to_its_assigned_shard(spark, tmp_path):
    rows = [*((i, "the same text") for i in range(2000)), *EDGE_CASE_ROWS]
    documents = make_df(spark, rows).selectExpr("*", "'old' AS shard")
    write_shards(
        assign_shards(documents, make_shard_names(4), n_slots=401), f"{tmp_path}/shards"
    )
    saved = spark.read.parquet(f"{tmp_path}/shards").collect()
    slot_table = build_slot_table(make_shard_names(4), 401)
    assert Counter((row.doc_id, row.text) for row in saved) == Counter(rows)
    assert all(slot_table[row.slot] == row.shard for row in saved)
    assert all(430 < n < 570 for n in Counter(row.shard for row in saved).values())
