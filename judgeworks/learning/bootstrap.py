"""Bootstrap confidence intervals for the mean score gain from fine-tuning."""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    get,
    pmod,
    posexplode,
    sort_array,
    when,
    xxhash64,
)

from judgeworks.functions.batched import apply_batched_udf
from judgeworks.functions.scores import valid_score_gain
from judgeworks.operators.joins import join_lookup, materialize_if_large
from judgeworks.operators.ordering import sum_preceding

# Unlike sums of doubles, decimal sums do not depend on row order.
_EXACT_DECIMAL_TYPE = "decimal(38, 22)"


def bootstrap_mean_gain(
    verdicts: DataFrame,
    runs: DataFrame,
    resamples: int = 2000,
    min_pairs: int = 30,
    seed: int = 0,
    values_per_block: int = 1000,
) -> DataFrame:
    """Compute each fine-tuned deployment's mean gain with a 95% percentile-bootstrap interval.

    Sampling n of n gains with replacement is equivalent to one multinomial draw over their value
    counts, so the verdicts are read once and never replicated. Distinct values are hash-partitioned
    into blocks, and each block computes its part of every resample. The interval is null for
    deployments with fewer than ``min_pairs`` gains.
    """
    gain = col("gain")
    group_keys = ["ft_deployment"]
    per_run = (
        verdicts.groupBy("run_id", valid_score_gain().alias("gain"))
        .count()
        .filter(gain.isNotNull())
    )
    gain_counts = materialize_if_large(
        join_lookup(per_run, runs.select("run_id", *group_keys), ["run_id"], gain)
        .groupBy(*group_keys, gain)
        .agg(F.sum("count").alias("n"))
    )
    n_blocks = gain_counts.groupBy(group_keys).agg(
        ceil(count("*") / values_per_block).alias("n_blocks")
    )
    blocks = join_lookup(gain_counts, n_blocks, group_keys, gain).groupBy(
        *group_keys, pmod(xxhash64(gain), col("n_blocks")).alias("block")
    )
    block_offsets = blocks.agg(F.sum("n").alias("n")).select(
        *group_keys,
        "block",
        sum_preceding("n", group_keys, "block").alias("n_before"),
        F.sum("n").over(Window.partitionBy(group_keys)).alias("n_pairs"),
    )

    def resample_block(
        value_counts: list[list[float]], n_before: int, n_pairs: int
    ) -> np.ndarray:
        """Return the block's observed sum, followed by its sum in each resample."""
        gains, counts = np.array(value_counts).T
        bounds = (n_before, n_before + int(counts.sum()))
        below_start, below_end = (
            _count_draws_below(bound, n_pairs, resamples, seed) for bound in bounds
        )
        rng = np.random.default_rng([seed, 1, n_before])
        return (
            np.vstack(
                [
                    counts,
                    rng.multinomial(below_end - below_start, counts / counts.sum()),
                ]
            )
            @ gains
        )

    block_sums = apply_batched_udf(
        resample_block, "array<double>", "counted", "n_before", "n_pairs"
    )
    mean = col("total").cast("double") / col("n_pairs")
    draw = col("draw")
    resampled_mean = when((draw > 0) & (col("n_pairs") >= min_pairs), mean)
    sorted_means = sort_array(collect_list(resampled_mean))
    return (
        blocks.agg(sort_array(collect_list(array(gain, "n"))).alias("counted"))
        .join(block_offsets, [*group_keys, "block"])
        .select(*group_keys, "n_pairs", block_sums.alias("sums"))
        .select(*group_keys, "n_pairs", posexplode("sums").alias("draw", "part"))
        .groupBy(*group_keys, "n_pairs", draw)
        .agg(F.sum(col("part").cast(_EXACT_DECIMAL_TYPE)).alias("total"))
        .groupBy(*group_keys, "n_pairs")
        .agg(
            F.max(when(draw == 0, mean)).alias("mean_gain"),
            get(sorted_means, math.ceil(resamples / 40) - 1).alias("ci_low"),
            get(sorted_means, math.ceil(resamples * 39 / 40) - 1).alias("ci_high"),
        )
    )


def _count_draws_below(limit: int, n: int, resamples: int, seed: int) -> np.ndarray:
    """Count, for each resample, how many of ``n`` draws from ``range(n)`` fall below ``limit``.

    Bisects the range towards the limit. Each split is seeded by its midpoint, so all blocks compute
    the same splits without coordination and their draw counts sum to exactly ``n``.
    """
    low = 0
    high = n
    n_below = np.zeros(resamples, np.int64)
    n_in_range = np.full(resamples, n)
    while low < limit < high:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, 0, middle])
        n_left = rng.binomial(n_in_range, (middle - low) / (high - low))
        if limit <= middle:
            high, n_in_range = middle, n_left
        else:
            low = middle
            n_below = n_below + n_left
            n_in_range = n_in_range - n_left
    return n_below + n_in_range if limit == high else n_below
