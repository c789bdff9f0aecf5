"""Test upserts and the latest-verdicts table built on them."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from judgeworks.jobs.latest_verdicts import get_latest_verdicts_table, merge_verdicts
from tests.support.awkward import EPOCH
from tests.support.warehouse import make_table_df


def test_late_arriving_older_run_does_not_overwrite_newer_verdicts(spark, tmp_path):
    start_times = {1: EPOCH + timedelta(days=1), 2: EPOCH}
    runs = [
        {"run_id": run, "dataset_id": 1, "started_at": ts}
        for run, ts in start_times.items()
    ]
    keys = [(1, 0), (1, None), (2, 0), (2, 1), (3, 0)]
    rows = [
        {"verdict_id": i, "run_id": run, "record_index": index}
        for i, (run, index) in enumerate(keys)
    ]
    for run in (1, 2, 3, 1):
        batch_df = make_table_df(spark, "answer_scores", rows).filter(
            col("run_id") == run
        )
        merge_verdicts(batch_df, make_table_df(spark, "eval_runs", runs), str(tmp_path))
    latest_df = get_latest_verdicts_table(spark, str(tmp_path)).read()
    assert sorted(latest_df.select("record_index", "verdict_id").collect()) == [
        (0, 0),
        (1, 3),
    ]
    null_key_df = spark.read.parquet(f"{tmp_path}/keyless")
    assert sorted(row.verdict_id for row in null_key_df.collect()) == [1, 4]
