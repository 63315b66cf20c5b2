"""Shared fixtures for the local Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from holdfast.operators import ordering, summaries
from holdfast.session import start_session
from holdfast.sources.folders import Folder
from tests import made_up
from tests.outcomes import Outcome


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Tests run short queries on small data, so the optimising JIT compiler is not worth its cost.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        # Keep small tables in multiple partitions so that tests exercise distributed execution.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("holdfast-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    """Return the path to a dataset of about 500 subscribers."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Return the path to a dataset of about 5,000 subscribers."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Return the path to a dataset of about 50,000 subscribers."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), **made_up.empty_tables()
    )


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture(params=["as_small", "as_large"])
def any_size(request, monkeypatch):
    """Run a test twice: with the default thresholds, and with small-table fast paths disabled."""
    if request.param == "as_large":
        monkeypatch.setattr(ordering, "WINDOW_ROWS", 2)
        monkeypatch.setattr(summaries, "FEW_ROWS", 1)


def pytest_collection_modifyitems(items):
    """Run end-to-end query tests first, so they finish before others monkeypatch the library."""
    items.sort(key=lambda test: "outcome" not in test.fixturenames)


@pytest.fixture(scope="session")
def started_queries(request, spark, tmp_path_factory):
    """Run the selected tests' queries concurrently, since small queries are mostly idle."""
    query_cases = dict.fromkeys(
        test.callspec.params["outcome"]
        for test in request.session.items
        if "outcome" in test.fixturenames
    )
    pool = ThreadPoolExecutor(6)
    yield {
        (query, tables_fixture): pool.submit(
            Outcome.of,
            spark,
            query,
            request.getfixturevalue(tables_fixture),
            str(tmp_path_factory.mktemp("output")),
        )
        for query, tables_fixture in query_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, started_queries) -> Outcome:
    """Return the result and stored output of the query specified with `outcomes.of`."""
    return started_queries[request.param].result()
