"""Shared pytest fixtures for the Spark session and the test warehouses."""

import os
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from judgeworks.runtime.session import session_settings
from tests.support.awkward import build_edge_case_tables
from tests.support.clients import CallLog
from tests.support.warehouse import Warehouse

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the sample warehouse at scale factor 0.01."""
    return Warehouse(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Create a small warehouse with edge-case rows and skewed keys."""
    return Warehouse.write(
        tmp_path_factory.mktemp("awkward"), build_edge_case_tables(seed=0)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """Create a warehouse of empty tables."""
    return Warehouse.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def call_log(tmp_path_factory):
    """Return a log that counts the model calls made during a test."""
    return CallLog(tmp_path_factory.mktemp("calls") / "log")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins are planned as they are on large data."""
    with session_settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def scalable_writes(no_broadcast, monkeypatch):
    """Fail any write whose physical plan has a cross join, a broadcast or a row-at-a-time UDF."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not re.search("Broadcast|Cartesian|BatchEvalPython", plan), plan
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_with_plan_check)


@pytest.fixture(params=["sample", "awkward", "empty"])
def warehouse(request):
    """Parametrize a test over all warehouses, enabling ``scalable_writes`` for ``awkward``."""
    if request.param == "awkward":
        request.getfixturevalue("scalable_writes")
    return request.getfixturevalue(request.param)
