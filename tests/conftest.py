"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from noonarc.session import build_session
from tests.made_up import append_tables, make_edge_case_fleet

settings.register_profile("repeatable", derandomize=True, deadline=None, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "Pacific/Auckland",  # Results must not depend on the session time zone.
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def delivered_dir() -> str:
    """Return the folder containing the shared tables for a small fleet."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write the ``make_edge_case_fleet`` tables to a temporary folder, splitting each curve across three files."""
    folder = tmp_path_factory.mktemp("odd")
    tables = make_edge_case_fleet()
    for part in range(3):
        append_tables(folder, {name: rows[part::3] for name, rows in tables.items()})
    return str(folder)


@pytest.fixture(scope="session", params=["delivered_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over both fleet datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def for_each_name(request) -> Callable[[Callable], dict[str, Future]]:
    """Return a runner that calls a function for each ``name`` parameter value in the module's selected tests.

    A small job leaves most cores idle, so several run concurrently. A failure is raised in the test for that name.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    names = dict.fromkeys(
        item.callspec.params["name"]
        for item in selected_tests
        if "name" in item.fixturenames
    )

    def run(func: Callable) -> dict[str, Future]:
        with ThreadPoolExecutor(4) as pool:
            return {name: pool.submit(func, name) for name in names}

    return run
