"""Row numbering, prefix sums and deduplication that avoid sorting a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lit,
    max_by,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from judgeworks.operators.joins import (
    fits_broadcast,
    join_null_safe,
    join_lookup,
    materialize_if_large,
)
from judgeworks.runtime.scratch import materialize

# A 64-bit key is split into the low 14 bits, two 17-bit segments and the high 16 bits.
_BLOCK_BITS = (14, 17, 17)


def sum_preceding(
    value: Column | str, partition_by: Sequence[str], *order_by: Column | str
) -> Column:
    """Sum ``value`` over the preceding rows of a window partition, whose size must be bounded."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    total = F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return coalesce(total, lit(0))


def place(partition_by: Sequence[str], *order_by: Column | str) -> Column:
    """Return 1-based row numbers. Use only on bounded partitions or before a top-N filter."""
    return row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))


def with_row_position(
    df: DataFrame, group_by: Sequence[str], key: str, output_col: str
) -> DataFrame:
    """Add each row's 0-based position in its group by ``key``, an integer unique in the group.

    Rows are numbered within blocks of adjacent keys, and each block is offset by the row count of
    the preceding blocks. The offsets are computed recursively in the same way. Since keys are
    unique, a window holds at most 2^14 rows or 2^17 counts, regardless of key distribution. The
    rows are shuffled once. Rows with a null group key get a null position.
    """
    return _with_blockwise_prefix_sum(
        df, group_by, key, lit(1), output_col, _BLOCK_BITS
    )


def _with_blockwise_prefix_sum(
    df: DataFrame,
    group_by: Sequence[str],
    key: str,
    weight: Column,
    output_col: str,
    block_bits: Sequence[int],
) -> DataFrame:
    if not block_bits:
        return df.withColumn(output_col, sum_preceding(weight, group_by, key))
    block_col = f"_block_{len(block_bits)}"
    offset_col = f"_offset_{len(block_bits)}"
    partition_by = [*group_by, block_col]
    blocked = df.withColumn(block_col, shiftright(key, block_bits[0]))
    totals = blocked.groupBy(partition_by).agg(F.sum(weight).alias("_total"))
    offsets = _with_blockwise_prefix_sum(
        totals, group_by, block_col, col("_total"), offset_col, block_bits[1:]
    )
    return (
        blocked.withColumn(output_col, sum_preceding(weight, partition_by, key))
        .join(offsets.drop("_total"), partition_by, "left")
        .select(*df.columns, (col(offset_col) + col(output_col)).alias(output_col))
    )


def with_prefix_sum(
    counts: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight`` in each group. ``order_by`` must have no ties.

    Intended for value counts, which are usually small enough for a single window. Larger inputs
    are range-partitioned, and each partition is offset by the total of the preceding partitions.
    """
    counts = materialize_if_large(counts)
    if fits_broadcast(counts):
        return counts.withColumn(output_col, sum_preceding(weight, group_by, *order_by))
    # Range boundaries are sampled and could change on recomputation, so materialize the result.
    by_range = counts.repartitionByRange(*group_by, *order_by)
    partitioned = materialize(
        by_range.withColumn("_range", spark_partition_id()), "ranges"
    )
    partition_by = [*group_by, "_range"]
    offsets = (
        partitioned.groupBy(partition_by)
        .agg(F.sum(weight).alias("_total"))
        .select(
            *partition_by, sum_preceding("_total", group_by, "_range").alias("_offset")
        )
    )
    prefix_sum = (
        col("_offset") + sum_preceding(weight, partition_by, *order_by)
    ).alias(output_col)
    return join_null_safe(
        partitioned, materialize_if_large(offsets), partition_by
    ).select(*counts.columns, prefix_sum)


def rank_by_frequency(counts: DataFrame, by: Sequence[str], label: str) -> DataFrame:
    """Rank ``(label, n)`` rows per group by descending count, breaking ties in code point order.

    Adds ``place``, ``n_total`` and ``n_labelled``. Null labels count toward ``n_total`` only and
    are excluded from the output.
    """
    counts = materialize_if_large(counts)
    has_label = col(label).isNotNull()
    totals = counts.groupBy(*by).agg(
        F.sum("n").alias("n_total"),
        F.sum(when(has_label, col("n"))).alias("n_labelled"),
    )
    order_by = [desc("n"), asc(label)]
    ranked = with_prefix_sum(counts.filter(has_label), by, order_by, lit(1), "place")
    one_based = ranked.withColumn("place", col("place").cast("int") + 1)
    return join_lookup(one_based, totals, by, label)


def keep_latest(
    df: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``precedence``.

    Unlike a window, an aggregate drops most versions of a hot key before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in key]
    latest = max_by(struct(*value_columns), struct(*precedence))
    return df.groupBy(*key).agg(latest.alias("_latest")).select(*key, "_latest.*")
