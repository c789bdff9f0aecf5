"""Tests for the pipeline stages and queries on synthetic, edge-case and empty tables."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from judgeworks.llm import queries
from judgeworks.llm.corpus import TABLE_SCHEMAS, read_corpus, store
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    apply_random_edits,
    make_df,
    prose,
)

EXPECTED_SCHEMAS = {
    queries.line_quality: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint,"
    " n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean,"
    " content_share double, boilerplate_lines array<bigint>",
    queries.licence_scan: "doc_id bigint, licences array<string>, category string,"
    " sentence_ids array<string>",
    queries.suffix_dedup: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint,"
    " kept_sha256 string, spans array<struct<start:int,end:int>>",
    queries.benchmark_leaks: "doc_id bigint, contaminated boolean, n_items bigint, item_id bigint,"
    " coverage double, reparameterised boolean",
    queries.near_duplicates: "doc_id bigint, class_id bigint, kept boolean",
    queries.quality_ranking: "doc_id bigint, held_out boolean, score double, predicted int,"
    " strength double, above_quantile boolean",
    queries.shard_placement: "doc_id bigint, shard string, slot bigint, n_bytes bigint",
    queries.sequence_packing: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint,"
    " doc_tokens bigint, sequence_id bigint, offset bigint",
    queries.language_id: "doc_id bigint, held_out boolean, lang_pred string, score double,"
    " bits_per_byte double",
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
}
JVM_ONLY_QUERIES = (queries.licence_scan, queries.benchmark_leaks, queries.url_verdicts)


def write_tables(spark, folder, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        df = make_df(spark, tables.get(name, []), schema)
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module", params=[EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def corpus(request, spark, tmp_path_factory):
    rows = request.param
    tables = {
        "documents": [(*row, None, None, None) for row in rows],
        "labels": [(doc_id, 1 if text else None, None) for doc_id, text in rows],
        "benchmark": rows,
        "pages": [(row[0], f"http://{i}/", None) for i, row in enumerate(rows)],
    }
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), **tables), rows


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_query_has_expected_schema_plan_and_row_ids(spark, corpus, query):
    folder, rows = corpus
    result = query(spark, folder)
    assert ", ".join(map(" ".join, result.dtypes)) == EXPECTED_SCHEMAS[query]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    assert query not in JVM_ONLY_QUERIES or not ("Python" in plan or "Arrow" in plan)
    assert Counter(row[0] for row in result.collect()) == Counter(
        row[0] for row in rows
    )


def test_pipeline_runs_when_all_documents_are_filtered_out(spark, tmp_path):
    folder = write_tables(spark, tmp_path, documents=[(1, None, None, None, None)])
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_each_stage_removes_expected_documents_and_spans(spark, tmp_path):
    rng = random.Random(0)
    texts = {i: prose(rng, 300) for i in range(20)}
    passage = prose(rng, 60)
    benchmark_item = prose(rng, 25)
    unique_text = prose(rng, 200)
    texts |= {
        20: "12345 !!!",
        21: None,
        22: texts[0],
        23: apply_random_edits(rng, texts[1], 2),
        24: f"{passage}\n{prose(rng, 200)}",
        25: f"{unique_text}\t{passage}",
        26: f"{prose(rng, 100)} {benchmark_item} {prose(rng, 100)}",
        None: prose(rng, 100),
    }
    rows = [(i, text, "xx", None, len(text or "")) for i, text in texts.items()]
    folder = write_tables(
        spark, tmp_path, documents=[*rows, rows[5]], benchmark=[(1, benchmark_item)]
    )
    docs = read_corpus(spark, folder).withColumns(
        {name: lit(name) for name in COLLIDING_COLUMN_NAMES}
    )

    remaining_ids = set(texts)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{20, 21}, {22, 23}, set(), {26}]
    ):
        input_df, docs = docs, store(stage(spark, docs, folder), name)
        remaining_ids -= dropped_ids
        assert docs.dtypes == input_df.dtypes
        assert {row.doc_id for row in docs.collect()} == remaining_ids
    texts[25] = f"{unique_text}\t"
    expected = [
        (i, texts[i], "xx", None, len(texts[i]), *COLLIDING_COLUMN_NAMES)
        for i in remaining_ids
    ]
    assert Counter(map(tuple, docs.collect())) == Counter(expected)
    assert {
        piece.doc_id for piece in corpus_pipeline.pack(spark, docs, folder).collect()
    } == remaining_ids
