"""Shared pytest fixtures for the Spark session and input datasets."""

import itertools
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tallyhaul.session import build_session
from tallyhaul.sources.folders import Folder
from tests.dirty_tables import generate_dirty_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # This time zone has a DST transition on 2017-11-05, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    """Return the directory of the medium-sized sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def dirty_tables(tmp_path_factory):
    """Return a directory of small tables full of duplicates, nulls and misspellings."""
    return write_tables(tmp_path_factory.mktemp("dirty"), **generate_dirty_rows(seed=1))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on input rows keyed by table name."""
    return lambda job, **rows_by_table: job(
        spark, write_tables(tmp_path, **rows_by_table)
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the session config for one test."""
    original_conf = {}

    def override_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so that small tables span multiple tasks like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def written(monkeypatch):
    """Return a list that captures every DataFrame written during the test."""
    captured_dfs = []
    original_init = DataFrameWriter.__init__

    def capture_and_init(writer, df):
        captured_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_and_init)
    return captured_dfs


@pytest.fixture
def despite_stops(monkeypatch):
    """Return a function that retries a job, injecting a failure one commit later on each attempt.

    Jobs commit through `Folder.add_record`. The function returns the first successful run's result.
    """
    original_add_record = Folder.add_record

    def run_with_failures(job, first_failure_at=0):
        for max_commits in itertools.count(first_failure_at):
            commit_counter, failed_commits = itertools.count(), []

            def add_record_or_fail(folder, name, record):
                if next(commit_counter) >= max_commits:
                    failed_commits.append(name)
                    raise OSError("stopped by the test")
                original_add_record(folder, name, record)

            with monkeypatch.context() as patch:
                patch.setattr(Folder, "add_record", add_record_or_fail)
                try:
                    result = job()
                except (OSError, StreamingQueryException):
                    if not failed_commits:
                        raise
                else:
                    assert max_commits > first_failure_at, "the job was never stopped"
                    return result

    return run_with_failures
