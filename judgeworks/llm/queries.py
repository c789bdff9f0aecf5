"""Queries that run each corpus operator with production settings on the tables in ``data_dir``."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    octet_length,
    sha2,
    size,
    struct,
)

from judgeworks.llm.corpus import read_corpus
from judgeworks.llm.decontamination import find_leaks, summarise_leaks
from judgeworks.llm.language import fit_language_model, identify_language
from judgeworks.llm.licences import scan_licences
from judgeworks.llm.line_quality import (
    fit_line_model,
    label_lines,
    build_spliced_examples,
)
from judgeworks.llm.near_duplicates import cluster_near_duplicates
from judgeworks.llm.packing import pack_documents
from judgeworks.llm.ranking import rank_documents
from judgeworks.llm.repeats import cut_repeated_bytes, find_repeats
from judgeworks.llm.sharding import assign_shards, make_shard_names
from judgeworks.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, filter_urls

MIN_QUALITY_SCORE = 0.3
N_SHARDS = 64
TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text statistics, boilerplate lines and the filter decision for each document."""
    documents = read_corpus(spark, data_dir)
    model = fit_line_model(
        build_spliced_examples(documents, read_corpus(spark, data_dir, "labels"))
    )
    return label_lines(documents, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "content_share",
        "boilerplate_lines",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licences(read_corpus(spark, data_dir))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans removed per document by deduplicating substrings of 100 bytes or more."""
    documents = read_corpus(spark, data_dir)
    n_removed = aggregate(
        "spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return cut_repeated_bytes(documents, find_repeats(documents)).select(
        "doc_id",
        "n_bytes",
        n_removed.cast("bigint").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    documents = read_corpus(spark, data_dir)
    return summarise_leaks(
        documents, find_leaks(documents, read_corpus(spark, data_dir, "benchmark"))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    clusters = cluster_near_duplicates(read_corpus(spark, data_dir))
    return clusters.select("doc_id", "class_id", col("is_first").alias("kept"))


def quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, holding out the labels of one fifth of the ids."""
    held_out = _is_in_fold(0, 5)
    ratings = read_corpus(spark, data_dir, "labels").filter(~held_out)
    return rank_documents(read_corpus(spark, data_dir), ratings).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
        "strength",
        "above_quantile",
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard assignment and text size in bytes."""
    assigned = assign_shards(read_corpus(spark, data_dir), make_shard_names(N_SHARDS))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return assigned.select("doc_id", "shard", "slot", n_bytes.alias("n_bytes"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's tokens in the packed training sequences."""
    return pack_with_checksums(read_corpus(spark, data_dir)).drop("ids")


def pack_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and add a checksum of each piece's token ids.

    ``tokenizer_dir`` contains the vocabulary file and defaults to the ``TOKENIZER_DIR`` environment
    variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return pack_documents(documents, tokenizer_file, EOS_TOKEN_ID).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the ids from training."""
    documents = read_corpus(spark, data_dir)
    held_out = _is_in_fold(1, 3)
    model = fit_language_model(documents.filter(~held_out))
    return identify_language(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow each page. Pages that match no rule are allowed."""
    rule_literals = [[lit(value) for value in rule] for rule in URL_RULES]
    rule_array = array(*(struct(*rule) for rule in rule_literals)).cast(
        f"array<struct<{RULE_SCHEMA}>>"
    )
    rules = spark.range(1, numPartitions=1).select(inline(rule_array))
    return filter_urls(read_corpus(spark, data_dir, "pages"), rules)


def url_verdicts_sql() -> str:
    """Return the DuckDB query equivalent to ``url_verdicts``."""
    return files(__package__).joinpath("url_verdicts.sql").read_text(encoding="utf-8")


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``n_folds`` is ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
