"""Shared fixtures: the Spark session and the input data directories for queries."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from newslens.operators import similarity, skew
from newslens.plans.catalog import all_queries
from newslens.session import SHUFFLE_PARTITIONS_KEY, build_session, session_settings
from newslens.sources import scratch
from tests import awkward
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session whose time zone has a half-hour offset and DST, which must not affect results."""
    base_dir = tmp_path_factory.mktemp("spark")
    # Test queries finish too quickly to benefit from the optimising JIT compiler.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC "
        f"-Dderby.stream.error.file={base_dir}/derby.log"
    )
    session = build_session(
        "newslens-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def few_tasks(spark):
    """Use two shuffle partitions, for tests that run many small batches."""
    with session_settings(spark, {SHUFFLE_PARTITIONS_KEY: "2"}):
        yield


@pytest.fixture
def scratch_by_uri(monkeypatch, tmp_path):
    """Set the shared scratch directory to a file:// URI instead of a plain path."""
    monkeypatch.setattr(scratch, "shared_folder", lambda _: tmp_path.as_uri())


@pytest.fixture(scope="session")
def sample_dir():
    """A directory of realistic tables with 10,000 stored articles."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A directory of small tables with edge cases and hot keys."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A directory of empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


def force_large_data_paths(patch: pytest.MonkeyPatch) -> None:
    """Lower thresholds so small inputs take the code paths for hot keys and oversized buckets."""
    patch.setattr(skew, "MIN_HOT_ROWS", 5)
    patch.setattr(skew, "TILE_ROWS", 4)
    patch.setattr(similarity, "MAX_BUCKET_PAIRS", 16)
    patch.setattr(similarity, "MAX_CROWDED_PAIRS", 0)


@pytest.fixture
def large_data_paths(monkeypatch):
    """Apply `force_large_data_paths` for a single test."""
    force_large_data_paths(monkeypatch)


@pytest.fixture(scope="class")
def results(request, spark):
    """Result futures, keyed by query name, for the selected tests of a class.

    The class names its input fixture in `data` and may set `forces_large_data_paths`. Spark is
    mostly idle on small tables, so queries run concurrently, each in its own session.
    """
    data_dir = request.getfixturevalue(request.cls.data)
    tests = [test for test in request.session.items if test.cls is request.cls]
    queries = all_queries()

    def run_query(name: str):
        return queries[name](spark.newSession(), data_dir).toArrow()

    with pytest.MonkeyPatch.context() as patch:
        if getattr(request.cls, "forces_large_data_paths", False):
            force_large_data_paths(patch)
        pool = ThreadPoolExecutor(4)
        query_names = [test.callspec.params["name"] for test in tests]
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)
