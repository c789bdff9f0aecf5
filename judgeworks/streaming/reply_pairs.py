"""Pair fine-tuned and base replies as they arrive, so that records can be sent to the judge.

The query is stateless. Each reply is stored once in a table and retained indefinitely. A
micro-batch reads only the IDs and start times of the stored replies near its own time range.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from judgeworks.operators.call_timelines import time_bucket_start
from judgeworks.operators.calls import (
    MICROS_PER_MINUTE,
    deduplicate_calls,
    start_micros,
)
from judgeworks.sources.keyed_table import KeyedTable
from judgeworks.streaming.runner import AVAILABLE_NOW, StreamOptions, start
from judgeworks.vocabulary import ANSWER_STAGES, RECORD_KEY

_REPLY_SCHEMA = """
    start bigint, call_id bigint, run_id bigint, record_id bigint, stage string, content string,
    batch_id bigint
"""
_PAIR_SCHEMA = "ft_call_id bigint, base_call_id bigint, run_id bigint, record_id bigint"


def read_saved_pairs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the saved pairs, joined to their replies to add ``ft_content`` and ``base_content``."""
    replies, pairs = _reply_and_pair_tables(spark, output_dir)
    paired = pairs.read()
    for stage in ANSWER_STAGES:
        texts = (
            replies.read_inserted()
            .filter(col("stage") == stage)
            .select("call_id", "content")
        )
        paired = paired.join(
            texts.toDF(f"{stage}_call_id", f"{stage}_content"), f"{stage}_call_id"
        )
    return paired.select(*pairs.columns, "ft_content", "base_content")


def start_reply_pairs(
    calls: DataFrame,
    output_dir: str,
    options: StreamOptions = AVAILABLE_NOW,
    max_gap_minutes: int = 10,
) -> StreamingQuery:
    """Pair replies to the same record that started at most ``max_gap_minutes`` apart.

    Each pair is written by the micro-batch in which its second reply arrives.
    """
    max_gap_micros = max_gap_minutes * MICROS_PER_MINUTE

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        replies, pairs = _reply_and_pair_tables(batch_df.sparkSession, output_dir)
        start_time = start_micros().alias("start")
        incoming = deduplicate_calls(
            batch_df, start_time, *RECORD_KEY, "stage", "content"
        )
        replies.upsert(
            replies.without_saved_keys(incoming).withColumn("batch_id", lit(batch_id))
        )
        saved_replies = replies.read_inserted()
        new_replies = saved_replies.filter(col("batch_id") == batch_id)
        time_range = new_replies.agg(
            F.min("start") - max_gap_micros, F.max("start") + max_gap_micros
        ).first()
        pairs.upsert(
            _find_new_pairs(
                new_replies,
                saved_replies.filter(col("start").between(*time_range)),
                max_gap_micros,
            )
        )

    is_answer = (
        col("stage").isin(*ANSWER_STAGES) & col("success") & col("content").isNotNull()
    )
    writer = calls.filter(is_answer).writeStream.foreachBatch(process_batch)
    return start(calls.sparkSession, writer, output_dir, options)


def _reply_and_pair_tables(
    spark: SparkSession, output_dir: str
) -> tuple[KeyedTable, KeyedTable]:
    return (
        KeyedTable(spark, f"{output_dir}/replies", _REPLY_SCHEMA, ("start", "call_id")),
        KeyedTable(
            spark, f"{output_dir}/pairs", _PAIR_SCHEMA, ("ft_call_id", "base_call_id")
        ),
    )


def _find_new_pairs(
    new_replies: DataFrame, saved_replies: DataFrame, max_gap_micros: int
) -> DataFrame:
    """Return the pairs whose second reply is in ``new_replies``.

    The join key includes a time bucket, so a record with many calls is spread across tasks.
    Adaptive query execution splits any bucket that is still skewed.
    """
    bucket_micros = max(2 * max_gap_micros, 1)
    buckets = array(
        *(
            time_bucket_start(col("start") + offset, bucket_micros)
            for offset in (-max_gap_micros, max_gap_micros)
        )
    )
    bucketed_replies = new_replies.withColumn("slice", explode(array_distinct(buckets)))
    other_replies = saved_replies.select(
        *RECORD_KEY,
        time_bucket_start(col("start"), bucket_micros).alias("slice"),
        struct("call_id", "stage", "start", "batch_id").alias("other"),
    )
    is_ft = col("stage") == "ft"
    call_id = col("call_id")
    other_call_id = col("other.call_id")
    return (
        bucketed_replies.join(other_replies, [*RECORD_KEY, "slice"])
        .filter(col("stage") != col("other.stage"))
        .filter(F.abs(col("start") - col("other.start")) <= max_gap_micros)
        .filter(is_ft | (col("other.batch_id") < col("batch_id")))
        .select(
            when(is_ft, call_id).otherwise(other_call_id).alias("ft_call_id"),
            when(is_ft, other_call_id).otherwise(call_id).alias("base_call_id"),
            *RECORD_KEY,
        )
    )
