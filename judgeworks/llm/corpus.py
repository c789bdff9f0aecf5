"""Corpus table schemas, document keys, and helpers for reading, sampling and materializing rows."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, pmod, struct, xxhash64

from judgeworks.operators.joins import join_lookup
from judgeworks.runtime.filesystem import escape_glob
from judgeworks.runtime.scratch import materialize
from judgeworks.runtime.session import session_settings

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
KEY_COLUMNS = ["id", "variant"]
KEY_SCHEMA = "id bigint, variant bigint"

_NARROW_ROWS_PER_TASK = 500_000
_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS`` from ``<data_dir>/<table_name>.parquet``.

    Spark cannot split a row group, so a small table with few files is repartitioned to use all cores.
    """
    df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        escape_glob(f"{data_dir}/{table_name}.parquet")
    )
    parallelism = spark.sparkContext.defaultParallelism
    size_mb = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() >> 20
    if parallelism <= size_mb < 16 * parallelism and len(df.inputFiles()) < parallelism:
        return df.repartition(parallelism)
    return df


def document_key() -> list[Column]:
    """Return ``KEY_COLUMNS``, which identify and order documents even with null or duplicate ids.

    Rows with the same id and text are one document. Different texts with the same id are separate
    documents, ordered by text hash. Documents with a null ``doc_id`` sort last.
    """
    return [
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID)).alias("id"),
        xxhash64("text").alias("variant"),
    ]


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return ``KEY_COLUMNS`` and a ``row`` struct of all columns, avoiding name collisions in joins."""
    return documents.select(*document_key(), struct("*").alias("row"))


def balanced_sample(labelled_df: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Return a roughly class-balanced sample of at most ``max_rows`` ``(doc_id, label_col)`` rows.

    A rare label's unused quota goes to the other labels. The sample depends only on the ids and
    the label counts. Rows with a null id or label are excluded.
    """
    valid_df = labelled_df.select("doc_id", label_col).dropna()
    label_counts = valid_df.groupBy(label_col).agg(count("*").alias("_size"))
    # Approximate rank of the row within its label, in pseudorandom order.
    approx_rank = pmod(xxhash64("doc_id"), lit(2**40)) / 2**40 * col("_size")
    return (
        join_lookup(valid_df, label_counts, [label_col], "doc_id")
        .filter(approx_rank < 2 * max_rows)
        .orderBy(approx_rank, "doc_id", label_col)
        .limit(max_rows)
        .select("doc_id", label_col)
    )


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage, clean up its shuffle files and read it back."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


@dataclass(frozen=True)
class NarrowTables:
    """Materializes narrow tables of ids and hashes, with a file count based on their row count.

    The session's shuffle partition count is tuned for text data. Writing one file per partition
    would create so many small files that opening and closing them would dominate the runtime.
    """

    n_tasks: int

    @classmethod
    def for_rows(cls, spark: SparkSession, n_rows: int) -> "NarrowTables":
        """Size the task count for up to about ``n_rows`` rows, using at least all task slots."""
        required_tasks = math.ceil(n_rows / _NARROW_ROWS_PER_TASK)
        return cls(max(required_tasks, spark.sparkContext.defaultParallelism))

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Coalesce ``df`` to ``n_tasks`` partitions and pass it to the module-level ``store``."""
        return store(df.coalesce(self.n_tasks), label)
