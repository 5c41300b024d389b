"""Shared fixtures: the Spark session and the test datasets."""

import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from gevel.catalog import Query, discover_queries
from gevel.operators import joins, ordered
from gevel.session import start_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Use a time zone with daylight saving time; no result should depend on it.
        "spark.sql.session.timeZone": "Europe/Amsterdam",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


def lower_thresholds(patch: pytest.MonkeyPatch) -> None:
    """Lower the size thresholds so that small inputs exercise the large-table code paths."""
    patch.setattr(joins, "BROADCAST_ROWS", 0)
    patch.setattr(ordered, "PIECE_ROWS", 4)
    patch.setattr(ordered, "MIN_PIECES", 1)


@pytest.fixture
def as_if_large(monkeypatch):
    lower_thresholds(monkeypatch)


@pytest.fixture(params=["small", "large"])
def any_size(request, monkeypatch):
    """Run a test on both the small-table and large-table code paths."""
    if request.param == "large":
        lower_thresholds(monkeypatch)


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def dataset(request) -> str:
    """Run a test on the sample tables, small edge-case tables (using the large-table code paths) and empty tables."""
    return request.param


@pytest.fixture(scope="session")
def data_dir(dataset, samples, tmp_path_factory) -> str:
    if dataset == "sample":
        return str(samples / "sf0.01")
    return made_up.write_tables(
        tmp_path_factory.mktemp(dataset),
        made_up.edge_case_rows() if dataset == "odd" else {},
    )


@pytest.fixture(scope="session")
def result_of(request, spark, dataset, data_dir) -> Callable[[Query], pa.Table]:
    """Return a cached lookup of query results on ``data_dir``. Full-suite runs precompute all results concurrently."""
    futures = {}

    def run_queries(queries: Iterable[Query]) -> None:
        with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
            max_workers=6
        ) as pool:
            if dataset == "odd":
                lower_thresholds(patch)
            for query in queries:
                futures[query] = pool.submit(
                    lambda query: query(spark, data_dir).toArrow(), query
                )

    def get_result(query: Query) -> pa.Table:
        if query not in futures:
            run_queries([query])
        return futures[query].result()

    if request.session.testscollected > len(discover_queries()):
        run_queries(discover_queries().values())
    return get_result
