"""Tests for exports, result folders and the viewer. Malformed files are synthetic."""

import csv
import json
import logging
import random

import pytest
from judgeworks.sources import exports
from tests.support.awkward import FRAGMENTS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.warehouse import make_table_df

SCORES_CSV = (
    "base_answer_score,fine_tuned_answer_score,best_answer\n0.2,0.6,x\n0.4,high,\n"
)
FORMATS = [
    (exports.write_csv, exports.read_csv),
    (exports.write_json, exports.read_json),
]


def write_files(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def test_csv_round_trips_arbitrary_text_with_spark_and_stdlib_readers(spark, tmp_path):
    rng = random.Random(0)
    fragments = [*FRAGMENTS, "\0", '""', "\x1a", "\N{ZERO WIDTH NO-BREAK SPACE}"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(5000)]
    texts.append('long, "text"\n' * 30_000)
    df = spark.createDataFrame(
        [(t, 1, t) for t in texts], "first string, k int, last string"
    )
    exports.write_csv(df, str(tmp_path), "k")
    assert_same_rows(
        exports.read_csv(spark, str(tmp_path), df.schema), collect_rows(df)
    )
    csv.field_size_limit(1 << 20)
    (path,) = tmp_path.glob("k=1/*.csv")
    with path.open(encoding="utf-8", newline="") as file:
        assert sorted(row["last"] for row in csv.DictReader(file)) == sorted(texts)


@pytest.mark.parametrize(("write", "read"), FORMATS)
def test_rewriting_a_run_overwrites_only_its_partition(spark, tmp_path, write, read):
    for keys in ([(1, 10), (1, 11), (2, 20)], [(1, 12)], []):
        dead_letters_df = make_table_df(
            spark,
            "bad_responses",
            [{"run_id": run_id, "line": line} for run_id, line in keys],
        )
        write(dead_letters_df, str(tmp_path), "run_id")
    saved_df = read(
        spark, str(tmp_path), dead_letters_df.select("line", "run_id", "error").schema
    )
    assert sorted(saved_df.collect()) == [(12, 1, None), (20, 2, None)]


@pytest.mark.parametrize(("write", "read"), FORMATS)
def test_multi_megabyte_string_round_trips(spark, tmp_path, write, read):
    df = spark.sql("SELECT 1 AS k, struct(repeat('a', 21000000) AS answer) AS nested")
    write(df, str(tmp_path), "k")
    saved_df = read(spark, str(tmp_path), df.schema)
    assert saved_df.selectExpr("length(nested.answer)").collect() == [(21_000_000,)]


def test_write_json_omits_null_fields(spark, tmp_path):
    dead_letters_df = make_table_df(
        spark, "bad_responses", [{"run_id": 1, "line": 2, "ft_response": ""}]
    )
    exports.write_json(dead_letters_df, str(tmp_path), "run_id")
    (path,) = tmp_path.glob("run_id=1/*.json")
    assert json.loads(path.read_text()) == {"line": 2, "ft_response": ""}
