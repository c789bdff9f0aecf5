"""Run costs, based on the prices in effect at the time of each call."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count_if,
    greatest,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from judgeworks.operators.calls import deduplicate_calls, token_count
from judgeworks.operators.joins import join_lookup
from judgeworks.operators.outcomes import (
    deciding_call_aggs,
    record_status_expr,
    with_reply_status,
)
from judgeworks.vocabulary import RECORD_KEY, STAGES

TOKEN_KINDS = ("prompt", "completion")


def with_call_cost(calls: DataFrame, prices: DataFrame) -> DataFrame:
    """Add each call's ``cost``, and the ``unpriced_tokens`` for which no price was in effect yet.

    The price with the latest ``valid_from`` as of the call's start applies; ties go to the highest
    ``price_id``. Negative and non-finite prices are ignored. Each deployment's price history is
    joined as a single row, which avoids sorting the log or fanning out its rows.
    """
    price = col("price_per_million")
    price_entry = struct("valid_from", "price_id", price)
    history_aggs = [
        collect_list(when(col("token_kind") == kind, price_entry))
        for kind in TOKEN_KINDS
    ]
    price_histories = (
        prices.filter((price >= 0) & (price < math.inf))
        .groupBy("deployment")
        .agg(*history_aggs)
        .toDF("deployment", *TOKEN_KINDS)
    )

    def effective_price(kind: str) -> Column:
        eligible_prices = F.filter(
            kind, lambda entry: entry["valid_from"] <= col("started_at")
        )
        return array_max(eligible_prices)["price_per_million"]

    token_counts = {
        kind: greatest(token_count(f"{kind}_tokens"), lit(0)) for kind in TOKEN_KINDS
    }
    cost = sum(n * zeroifnull(kind) for kind, n in token_counts.items()) / 1e6
    unpriced_tokens = sum(
        when(col(kind).isNull(), n).otherwise(0) for kind, n in token_counts.items()
    )
    return (
        join_lookup(calls, price_histories, ["deployment"], "call_id", "left")
        .withColumns({kind: effective_price(kind) for kind in TOKEN_KINDS})
        .select(
            *calls.columns, cost.alias("cost"), unpriced_tokens.alias("unpriced_tokens")
        )
    )


def run_costs(calls: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each run's cost breakdown.

    Every call counts as wasted except the three that determined the outcome of an ``ok`` record.
    """
    token_columns = [f"{kind}_tokens" for kind in TOKEN_KINDS]
    call_columns = (
        *RECORD_KEY,
        "stage",
        "attempt",
        "status",
        "deployment",
        "started_at",
        *token_columns,
    )
    is_ok = record_status_expr() == "ok"
    useful_cost = when(is_ok, sum(col(f"{stage}.cost") for stage in STAGES)).otherwise(
        0.0
    )
    return (
        with_call_cost(
            deduplicate_calls(with_reply_status(calls), *call_columns), prices
        )
        .groupBy(*RECORD_KEY)
        .agg(
            *deciding_call_aggs(["status", "cost"]),
            F.sum("cost").alias("cost"),
            F.sum(when(col("stage") == "judge", col("cost")).otherwise(0.0)).alias(
                "judging"
            ),
            F.sum("unpriced_tokens").alias("unpriced_tokens"),
        )
        .groupBy("run_id")
        .agg(
            F.sum("cost").alias("total_cost"),
            F.sum("judging").alias("judge_cost"),
            F.sum(greatest(col("cost") - useful_cost, lit(0.0))).alias("wasted_cost"),
            F.sum("unpriced_tokens").alias("unpriced_tokens"),
            count_if(is_ok).alias("n_ok"),
            try_divide(F.sum("cost"), count_if(is_ok)).alias("cost_per_ok"),
        )
    )
