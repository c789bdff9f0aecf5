"""Tests for running a single corpus operator from the command line."""

import pytest
from pyspark.errors import AnalysisException

from judgeworks.llm import queries
from judgeworks.llm.__main__ import OPERATORS, main


def test_writes_result_and_refuses_to_overwrite(spark, sample, tmp_path):
    args = ["shard_placement", sample.dir, str(tmp_path / "placed")]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    expected = queries.shard_placement(spark, sample.dir).collect()
    assert sorted(spark.read.parquet(args[-1]).collect()) == sorted(expected)


def test_help_lists_every_operator(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(operator.__name__ in help_text for operator in OPERATORS)
