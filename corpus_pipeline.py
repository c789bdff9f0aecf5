"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
all but the last return documents. ``run`` materializes each result to shared storage and reads it
back for the next stage, so losing an executor never recomputes a completed stage.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from judgeworks.llm.corpus import read_corpus, store
from judgeworks.llm.decontamination import drop_contaminated_documents, find_leaks
from judgeworks.llm.language import fit_language_model, filter_by_language
from judgeworks.llm.near_duplicates import (
    deduplicate_by_cluster,
    cluster_near_duplicates,
)
from judgeworks.llm.queries import pack_with_checksums
from judgeworks.llm.repeats import find_repeats, remove_repeats
from judgeworks.runtime.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the labelled subset.

    If ``docs`` has no labels, the classifier is trained on the corpus in ``sf_dir`` instead.
    """
    model = fit_language_model(docs)
    if not model.trees:
        model = fit_language_model(read_corpus(spark, sf_dir))
    return filter_by_language(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return deduplicate_by_cluster(docs, cluster_near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 100 bytes or more and recompute ``n_chars``."""
    deduplicated_df = remove_repeats(docs, find_repeats(docs))
    return deduplicated_df.withColumn("n_chars", length("text").cast("bigint"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated_documents(
        docs, find_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning chunks with their token ids and sequence positions."""
    return pack_with_checksums(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
