"""Tests for the sparse join: equivalence to an inner join and partition balance under key skew."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from judgeworks.llm.sparse_join import _apply_bloom_filter, join_sparse
from judgeworks.runtime.session import session_settings


@pytest.mark.parametrize("threshold", [-1, 1 << 20], ids=["salted", "broadcast"])
def test_matches_inner_join(spark, threshold):
    key_expr = "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN 7 WHEN 2 THEN 7 WHEN 3 THEN 8 ELSE id END"
    probe_df = spark.range(3000).selectExpr("id DIV 12 AS probe", f"{key_expr} AS key")
    lookup_df = spark.range(600).selectExpr(
        "id AS entry", "nullif(id DIV 2 * 7, 0) AS key"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        actual = join_sparse(probe_df, lookup_df, "key", col("probe")).collect()
        assert not join_sparse(
            probe_df.limit(0), lookup_df, "key", col("probe")
        ).collect()
    assert sorted(actual) == sorted(probe_df.join(lookup_df, "key").collect())


def test_hot_key_is_spread_across_partitions(spark, no_broadcast):
    probe_df = spark.range(4000).selectExpr("id", "id DIV 4000 AS key")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_sparse(probe_df, spark.range(1).toDF("key"), "key", col("id"))
        sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 4000 and max(sizes) < 4000 / 3


def test_bloom_filter_has_low_false_positive_rate(spark):
    probe_df = spark.range(200_000).toDF("key")
    lookup_df = spark.range(10_000).toDF("key")
    assert 10_000 <= _apply_bloom_filter(probe_df, lookup_df, "key").count() < 10_100
