"""Sharding by Maglev consistent hashing (Eisenbud et al., "Maglev", NSDI 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and the shards claim
their next free slot in round-robin order. Slot counts therefore differ by at most one, and adding
or removing a shard moves few documents between the remaining shards.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

# Caps the size of the broadcast lookup table. Allows 100 slots per shard for 40,000 shards.
MAX_SLOTS = 1 << 22
DEFAULT_SLOTS = 65_537


def make_shard_names(n_shards: int) -> list[str]:
    """Return shard names that remain stable when more shards are added."""
    return [f"shard-{index:05d}" for index in range(n_shards)]


def next_prime(minimum: int) -> int:
    """Return the smallest prime greater than or equal to ``minimum``."""
    return next(
        candidate
        for candidate in count(max(minimum, 2))
        if all(candidate % factor for factor in range(2, math.isqrt(candidate) + 1))
    )


def build_slot_table(shards: Sequence[str], n_slots: int = DEFAULT_SLOTS) -> list[str]:
    """Return the shard assigned to each slot. The result is independent of the order of ``shards``.

    Set ``n_slots`` to a prime of about 100 times the maximum expected shard count and keep it
    fixed: changing it reassigns nearly every document.
    """
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("Name at least one shard, and none twice.")
    if not len(shards) <= n_slots <= MAX_SLOTS or next_prime(n_slots) != n_slots:
        raise ValueError(
            f"The table size must be a prime from {len(shards)} to {MAX_SLOTS}."
        )
    shard_by_slot: dict[int, str] = {}
    round_robin = cycle(
        [(shard, _slot_permutation(shard, n_slots)) for shard in sorted(shards)]
    )
    for shard, permutation in islice(round_robin, n_slots):
        shard_by_slot[
            next(slot for slot in permutation if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(n_slots)]


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: Sequence[str] = ("doc_id",),
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add a ``slot`` column by hashing ``key``, and the ``shard`` assigned to that slot.

    Requires no shuffle. Existing columns with either name are replaced. Rows with equal keys,
    including nulls, go to the same shard; a large source or duplicate group is distributed like
    any other rows.
    """
    slot_table = build_slot_table(shards, n_slots)
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({"slot": range(n_slots), "shard": slot_table})
    )
    slotted_df = df.withColumn("slot", pmod(xxhash64(*key), lit(n_slots))).drop("shard")
    return slotted_df.join(broadcast(lookup_df), "slot").select(
        slotted_df["*"], "shard"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet partitioned by ``shard``.

    The rebalance shuffle splits a large shard across tasks, and therefore across files.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _slot_permutation(shard: str, n_slots: int) -> Iterator[int]:
    """Return the shard's slot order. ``n_slots`` is prime, so any stride visits every slot once."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8]) % n_slots
    stride = int.from_bytes(digest[8:16]) % (n_slots - 1) + 1
    return (
        position % n_slots
        for position in range(offset, offset + stride * n_slots, stride)
    )
