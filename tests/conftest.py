"""Shared fixtures: one Spark session per test process, and the datasets that the queries are tested against."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from stallhouse.session import get_local_session
from tests import awkward_data, side_by_side, support


def pytest_runtestloop(session):
    """Run test files in parallel across up to four processes. Set ``TEST_PROCESSES`` to override the limit."""
    max_processes = int(os.environ.get("TEST_PROCESSES", min(4, os.cpu_count() // 2)))
    process_count = min(max_processes, len({test.path for test in session.items}))
    options = session.config.option
    if (
        process_count < 2
        or options.collectonly
        or options.usepdb
        or session.testsfailed
        or not hasattr(os, "fork")
    ):
        return None
    side_by_side.run_files_in_parallel(session, process_count)
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "5g",
        # Tune for startup cost: much of the code runs only once, and Hadoop spawns a process per local file it creates.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m "
            "-Djdk.lang.Process.launchMechanism=vfork"
        ),
        # DST skipped midnight in this zone in 2017, which exposes any result that depends on the time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = get_local_session(settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def every_checkpoint_has_a_plan_that_scales():
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_with_plan_check(df, *args):
        support.assert_plan_scales(df)
        return original_checkpoint(df, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", checkpoint_with_plan_check)
        yield


def _get_sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of a realistic dataset with a few thousand orders."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the directory of a dataset large enough to evaluate model predictions."""
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return the directory of a small dataset full of data quality issues."""
    return support.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_data.tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory of empty tables."""
    return support.write_tables(tmp_path_factory.mktemp("empty"))
