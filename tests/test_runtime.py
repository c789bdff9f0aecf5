"""Tests for shared scratch storage, session settings and recovery from worker failure."""

import json
import subprocess
import sys
from collections import Counter
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from judgeworks.runtime.scratch import materialize, scratch_scope, get_scratch_root
from judgeworks.runtime.session import session_settings


def get_input_files(df):
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def make_fake_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_root_uses_cluster_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://cluster/shared/"}
    )
    assert get_scratch_root(cluster_session) == "hdfs://cluster/shared"


def test_scratch_root_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_fake_session("yarn", {}))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_files = get_input_files(materialize(spark.range(3), "outside"))
    with scratch_scope(spark):
        scoped_files = get_input_files(materialize(spark.range(3), "inside"))
        assert scoped_files and all(path.exists() for path in scoped_files)
    assert not any(path.exists() for path in scoped_files)
    assert unscoped_files and all(path.exists() for path in unscoped_files)


def test_settings_are_restored_after_an_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.files.maxPartitionBytes": 5,
    }
    original = {key: spark.conf.get(key, None) for key in overrides}
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        raise ZeroDivisionError
    assert {key: spark.conf.get(key, None) for key in overrides} == original


def test_settings_are_restored_when_contexts_overlap(spark):
    key = "spark.sql.files.maxPartitionBytes"
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(session_settings(spark, {key: 1}))
        second.enter_context(session_settings(spark, {key: 2}))
        first.close()
        assert spark.conf.get(key) == "2"
    assert spark.conf.get(key, None) is None


def test_worker_crash_repeats_only_calls_from_the_failed_task(tmp_path):
    script = Path(__file__).parent / "support" / "crashing_job.py"
    subprocess.run(
        [sys.executable, script, tmp_path], cwd=tmp_path, check=True, timeout=300
    )
    report = json.loads((tmp_path / "report.json").read_text())
    call_counts = Counter(report["models"])
    assert (tmp_path / "crashed").exists()
    assert report["ok"] == list(range(60))
    assert call_counts["ft"] == call_counts["base"] == 60
    assert 60 < call_counts["judge"] <= 75
