"""Tests for reading and loading JSON Lines record files. Malformed lines are synthetic."""

import gzip
import json

import pytest

from judgeworks.jobs.load_records import load_records
from judgeworks.sources.record_files import BadRecordError, read_record_files
from tests.support.clients import write_records


def make_topic_records(numbers):
    return [{"topic": str(number)} for number in numbers]


@pytest.mark.parametrize("split_bytes", [97, 1000, 1 << 20])
def test_record_index_matches_file_order_for_any_split_size(
    spark, tmp_path, split_bytes
):
    endings = ["\n", "\r\n", "\n \t\n"]
    text = "".join(
        json.dumps(row) + endings[i % 3]
        for i, row in enumerate(make_topic_records(range(300)))
    )
    (tmp_path / "a b.jsonl").write_bytes(text.encode())
    (tmp_path / "packed.jsonl.gz").write_bytes(gzip.compress(text.encode()))
    write_records(
        tmp_path / "set=x%3Ay" / "part-1", make_topic_records(range(100, 300))
    )
    write_records(tmp_path / "set=x%3Ay" / "part-0", make_topic_records(range(100)))
    records_df = read_record_files(
        spark, str(tmp_path), strict=True, range_bytes=split_bytes
    )
    match_counts_df = (
        records_df.filter("record_index = int(topic)").groupBy("file_name").count()
    )
    assert dict(match_counts_df.collect()) == {
        "a b.jsonl": 300,
        "packed.jsonl.gz": 300,
        "x:y": 300,
    }


def test_skips_only_spark_internal_files_and_parses_identical_lines_consistently(
    spark, tmp_path
):
    root = tmp_path / "in[1]"
    for name in (
        "_a.jsonl",
        ".b.jsonl",
        "_SUCCESS",
        "._a.jsonl.crc",
        "_temporary/0/part-0",
    ):
        write_records(root / name, make_topic_records([1]))
    (root / "marked").write_text(
        "\N{ZERO WIDTH NO-BREAK SPACE}{}\n" * 2, encoding="utf-8"
    )
    actual = read_record_files(spark, str(root)).select("file_name", "status").collect()
    assert sorted(actual) == [
        (".b.jsonl", "ok"),
        ("_a.jsonl", "ok"),
        *[("marked", "bad_json")] * 2,
    ]


def test_quarantines_bad_lines_and_preserves_unknown_keys(spark, tmp_path):
    source = tmp_path / "set.jsonl"
    source.write_text('{"topic": "a"} x\n\n{"topic": "b", "tags": [1]}\n{"topic": 3}\n')
    load_records(spark, source.as_uri(), f"{tmp_path}/out")
    records_df = spark.read.parquet(f"{tmp_path}/out/records")
    assert records_df.select("record_index", "topic", "extra").collect() == [
        (1, "b", '{"tags": [1]}')
    ]
    quarantine_df = spark.read.json(f"{tmp_path}/out/quarantine").orderBy(
        "record_index"
    )
    assert quarantine_df.select(
        "file_name", "record_index", "status", "raw_line"
    ).collect() == [
        ("set.jsonl", 0, "bad_json", '{"topic": "a"} x'),
        ("set.jsonl", 2, "bad_schema", '{"topic": 3}'),
    ]
    with pytest.raises(BadRecordError, match="2 bad line.*record 0 of set.jsonl"):
        load_records(spark, str(source), f"{tmp_path}/strict", strict=True)
    assert not (tmp_path / "strict").exists()


def test_local_path_overrides_configured_source(spark, tmp_path):
    local_path = write_records(tmp_path / "local.jsonl", make_topic_records([1]))
    loaded_df = load_records(
        spark, "s3a://unreachable/set.jsonl", f"{tmp_path}/out", local_path=local_path
    )
    assert loaded_df.first().file_name == "local.jsonl"


def test_missing_input_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.jsonl"):
        read_record_files(spark, f"{tmp_path}/absent.jsonl")
