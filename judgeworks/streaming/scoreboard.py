"""Maintain each run's mean scores and win rate as verdicts arrive.

When a record is judged again, its earlier verdict must be retracted from the totals, which a
streaming aggregation cannot do. State is therefore kept per block of consecutive records in a run.
Each micro-batch recomputes only the affected blocks, and the scoreboard aggregates the block totals.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from judgeworks.functions.scores import score
from judgeworks.operators import tallies
from judgeworks.operators.joins import join_lookup
from judgeworks.runtime.scratch import scratch_scope
from judgeworks.runtime.shipping import ship_package
from judgeworks.sources.keyed_table import KeyedTable
from judgeworks.streaming.runner import AVAILABLE_NOW, StreamOptions, start
from judgeworks.vocabulary import BASE, CANDIDATES, FINE_TUNED

_BLOCK_BITS = 12
_BLOCK_KEY = ("run_id", "keyless", "block")
_VERDICT_DTYPE = np.dtype(
    [("slot", "<i2"), ("verdict_id", "<i8"), *[(c, "<f8") for c in CANDIDATES]]
)
_BLOCK_COLUMNS = {
    "run_id": "bigint",
    "keyless": "boolean",
    "block": "bigint",
    "n_seen": "bigint",
    **dict.fromkeys(tallies.COUNT_COLUMNS, "bigint"),
    **dict.fromkeys(tallies.SUM_COLUMNS, "double"),
}
_BLOCK_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _BLOCK_COLUMNS.items()
)
_SCOREBOARD_SCHEMA = """
    run_id bigint, n_verdicts bigint, n_replaced bigint,
    mean_reference double, mean_base double, mean_fine_tuned double, win_pct double
"""


def scoreboard_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the scoreboard table, which has one row per run."""
    return KeyedTable(
        spark, f"{output_dir}/scoreboard", _SCOREBOARD_SCHEMA, ("run_id",)
    )


def start_scoreboard(
    verdicts: DataFrame, output_dir: str, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that keeps ``scoreboard_table`` up to date.

    Only the verdict with the highest ``verdict_id`` counts for each record, regardless of arrival
    order. Verdicts with a null ``record_index`` are all counted.
    """
    ship_package(verdicts.sparkSession)
    dedup_key = coalesce("record_index", "verdict_id")
    keyed_verdicts = verdicts.select(
        "run_id",
        col("record_index").isNull().alias("keyless"),
        shiftright(dedup_key, _BLOCK_BITS).alias("block"),
        dedup_key.bitwiseAND(2**_BLOCK_BITS - 1).alias("slot"),
        "verdict_id",
        lit(1).alias("n_seen"),
        *[score(candidate).alias(candidate) for candidate in CANDIDATES],
    )
    changed_blocks = (
        keyed_verdicts.mapInPandas(_drop_superseded_verdicts, keyed_verdicts.schema)
        .groupBy(*_BLOCK_KEY)
        .applyInPandasWithState(
            _update_block_state,
            _BLOCK_SCHEMA,
            "n_seen bigint, verdicts binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            _save_blocks(batch_df, output_dir)

    writer = changed_blocks.writeStream.outputMode("update").foreachBatch(write_batch)
    return start(verdicts.sparkSession, writer, output_dir, options)


def _drop_superseded_verdicts(chunks: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest verdict per record in each chunk, summing ``n_seen``.

    This map-side combine prevents shuffle skew from records that are judged many times.
    """
    record_key = [*_BLOCK_KEY, "slot"]
    for chunk in chunks:
        with_counts = chunk.assign(
            n_seen=chunk.groupby(record_key)["n_seen"].transform("sum")
        )
        yield with_counts.sort_values("verdict_id").drop_duplicates(
            record_key, keep="last"
        )


def _update_block_state(
    key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    n_seen, verdict_bytes = state.get if state.exists else (0, b"")
    latest = np.frombuffer(verdict_bytes, _VERDICT_DTYPE)
    for chunk in arrivals:
        n_seen += int(chunk["n_seen"].sum())
        incoming = np.rec.fromarrays(
            [chunk[name] for name in _VERDICT_DTYPE.names], _VERDICT_DTYPE
        )
        merged = np.concatenate([latest, incoming])
        newest_first = merged[np.argsort(merged["verdict_id"])[::-1]]
        latest = newest_first[np.unique(newest_first["slot"], return_index=True)[1]]
    state.update((n_seen, latest.tobytes()))

    n_wins = np.count_nonzero(latest[FINE_TUNED] > latest[BASE])
    score_counts = [np.count_nonzero(~np.isnan(latest[name])) for name in CANDIDATES]
    score_sums = [np.nansum(latest[name]) for name in CANDIDATES]
    totals = (*key, n_seen, len(latest), n_wins, *score_counts, *score_sums)
    yield pd.DataFrame([totals], columns=list(_BLOCK_COLUMNS))


def _save_blocks(changed_blocks: DataFrame, output_dir: str) -> None:
    spark = changed_blocks.sparkSession
    blocks = KeyedTable(spark, f"{output_dir}/blocks", _BLOCK_SCHEMA, _BLOCK_KEY)
    changed_runs = blocks.upsert(changed_blocks).select("run_id").distinct()
    run_metrics = (
        join_lookup(blocks.read(), changed_runs, ["run_id"], "block", "left_semi")
        .groupBy("run_id")
        .agg(
            *tallies.merge_total_aggs(),
            (F.sum("n_seen") - F.sum("n_verdicts")).alias("n_replaced"),
        )
        .select("run_id", "n_verdicts", "n_replaced", *tallies.means_and_win_rate())
    )
    scoreboard_table(spark, output_dir).upsert(run_metrics)
