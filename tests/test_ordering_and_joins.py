"""Test row numbering, limits and joins with skewed and sparse keys."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from judgeworks.operators.joins import (
    attach_details,
    fits_broadcast,
    join_lookup,
    materialize_if_large,
)
from judgeworks.operators.ordering import rank_by_frequency, with_row_position
from judgeworks.operators.records import limit_records
from judgeworks.runtime.session import session_settings


def test_row_positions_across_block_boundaries_and_full_key_range(spark):
    boundary_keys = [
        sign * 2**bits + offset
        for bits in (14, 39)
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
    random_keys = [
        random.Random(seed).randrange(-(2**63), 2**63) for seed in range(200)
    ]
    keys = sorted({-(2**63), 2**63 - 1, -1, 0, *boundary_keys, *random_keys})
    df = spark.createDataFrame(
        [(g, k) for g in (1, 2) for k in keys[::-g]], "g int, k bigint"
    )
    result = with_row_position(df, ["g"], "k", "position").orderBy("g", "k").collect()
    assert [row.position for row in result] == [
        *range(len(keys)),
        *range(len(keys[::2])),
    ]


def test_row_with_null_group_key_is_preserved(spark):
    df = spark.createDataFrame([(None, 5)], "g int, k bigint")
    assert with_row_position(df, ["g"], "k", "position").collect() == [(None, 5, None)]


def test_row_positions_in_single_large_group(spark):
    df = spark.range(0, 900_000, 3).withColumn("g", lit(1)).repartition(5)
    numbered_df = with_row_position(df, ["g"], "id", "position")
    assert numbered_df.filter("position * 3 = id").count() == 300_000


@pytest.mark.parametrize("by", [[], ["g"]])
def test_rank_by_frequency_handles_high_cardinality_labels(spark, no_broadcast, by):
    counts_df = spark.range(30_000).selectExpr(
        "1 AS g", "hex(id) AS label", "id DIV 7000 + 1 AS n"
    )
    ranked = rank_by_frequency(counts_df, by, "label").orderBy("place").collect()
    assert [row.place for row in ranked] == list(range(1, 30_001))
    assert ranked == sorted(ranked, key=lambda row: (-row.n, row.label))
    assert {row.n_total for row in ranked} == {sum(row.n for row in ranked)}


@pytest.mark.parametrize(
    ("max_records", "kept"),
    [(None, [5, 2]), (0, [5, 2]), (3, [3, 2]), (-1, [4, 1]), (-2, [3])],
)
def test_record_limits_apply_per_dataset(spark, max_records, kept):
    rows = [(1, i) for i in range(5)] + [(2, i) for i in range(2)]
    indexed_df = spark.createDataFrame(rows, "dataset_id int, record_index int")
    max_index_df = (
        limit_records(indexed_df, max_records).groupBy("dataset_id").max("record_index")
    )
    assert [max_index + 1 for _, max_index in sorted(max_index_df.collect())] == kept


def test_non_broadcast_lookup_join_spreads_hot_key_across_partitions(
    spark, no_broadcast
):
    df = spark.range(20_000).withColumn("k", when(col("id") > 9, 1))
    lookup_df = spark.createDataFrame(
        [(1, "hot"), (None, "none")], "k int, name string"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = join_lookup(df, lookup_df, ["k"], "id")
        partition_counts_df = (
            joined_df.withColumn("task", spark_partition_id()).groupBy("task").count()
        )
        assert max(n for _, n in partition_counts_df.collect()) < 6000
    assert dict(joined_df.groupBy("name").count().collect()) == {
        "hot": 19_990,
        "none": 10,
    }


def test_small_aggregate_of_large_table_fits_broadcast_once_materialized(spark):
    totals_df = spark.range(3_000_000).groupBy(col("id") > 5).count().toDF("k", "n")
    assert not fits_broadcast(totals_df)
    assert fits_broadcast(materialize_if_large(totals_df))


def test_attach_details_prefilters_large_table_with_semi_join(spark):
    keys_df = spark.createDataFrame([(7,), (7,), (-1,), (None,)], "id bigint")
    joined_df = attach_details(
        keys_df, spark.range(3_000_000).withColumn("text", F.hex("id")), ["id"]
    )
    assert joined_df.orderBy("id").collect() == [
        (None, None),
        (-1, None),
        (7, "7"),
        (7, "7"),
    ]
    assert "LeftSemi" in joined_df._jdf.queryExecution().executedPlan().toString()
