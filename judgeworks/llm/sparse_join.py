"""Join a very large probe side to a table of any size when few probe rows have a match.

A fixed-size Bloom filter drops nearly all probe rows during the scan. If the table is too large to
broadcast, the remaining rows are counted by join key and only hot keys are salted, in proportion
to their row counts. The table is therefore shuffled about once, regardless of probe-side skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from judgeworks.llm.corpus import store
from judgeworks.operators.joins import fits_broadcast

# Maximum number of 64-bit rows in the Bloom filter; enough for about ten million keys.
_BLOOM_FILTER_ROWS = 1 << 20
_PARTS_PER_PARTITION = 8


def join_sparse(
    probes: DataFrame, table: DataFrame, join_key: str, salt_by: Column
) -> DataFrame:
    """Inner join on ``join_key``. ``salt_by`` should vary among probe rows with the same key.

    ``table`` is read twice and its size determines the join strategy, so it should be materialised
    or small.
    """
    candidates = _apply_bloom_filter(probes, table, join_key)
    if fits_broadcast(table):
        return candidates.join(broadcast(table), join_key)
    return _join_salted(store(candidates, "probes"), table, join_key, salt_by)


def _apply_bloom_filter(
    probes: DataFrame, table: DataFrame, join_key: str
) -> DataFrame:
    """Filter probes with a blocked Bloom filter of the table's keys. Has no false negatives."""
    key_hash = xxhash64(join_key)

    def bit_mask(shift: int) -> Column:
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), bit_index)

    row_index = key_hash.bitwiseAND(_BLOOM_FILTER_ROWS - 1)
    mask = bit_mask(32).bitwiseOR(bit_mask(38))
    bloom_filter = table.groupBy(row_index.alias("_row")).agg(
        bit_or(mask).alias("_bits")
    )
    might_match = (row_index == col("_row")) & (col("_bits").bitwiseAND(mask) == mask)
    return probes.join(broadcast(bloom_filter), might_match).drop("_row", "_bits")


def _join_salted(
    probes: DataFrame, table: DataFrame, join_key: str, salt_by: Column
) -> DataFrame:
    """Salt and join. Hot keys hold over ``1 / n_parts`` of the probes, so fewer than ``n_parts`` exist."""
    n_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_parts = n_partitions * _PARTS_PER_PARTITION
    rows_per_salt = probes.count() // n_parts + 1
    salt_counts = probes.groupBy(join_key).agg(
        ceil(count("*") / rows_per_salt).alias("_n_salts")
    )
    hot_keys = broadcast(store(salt_counts.filter(col("_n_salts") > 1), "hot-keys"))
    n_salts = coalesce("_n_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, join_key, "left")
            .withColumn("_salt", salt)
            .drop("_n_salts")
        )

    salted_probes = add_salt(probes, pmod(xxhash64(salt_by), n_salts))
    replicated_table = add_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return salted_probes.join(replicated_table, [join_key, "_salt"]).drop("_salt")
