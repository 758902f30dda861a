"""Shared pytest fixtures for the Spark session and input table directories."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import awkward_tables
from tests.helpers import write_table
from ticketrail.operators import ordering
from ticketrail.session import build_session
from ticketrail.sources.catalog import TABLE_SCHEMAS

_OUTCOME = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run all selected cases of a test marked ``concurrent`` in a thread pool and report each separately.

    Query planning dominates the runtime of small Spark jobs, so this is several times faster. All cases
    share the first case's fixtures.
    """
    if not pyfuncitem.get_closest_marker("concurrent"):
        return None
    if _OUTCOME not in pyfuncitem.stash:
        test_fn = pyfuncitem.function
        fixtures = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_fn).parameters
        }
        with ThreadPoolExecutor(min(6, os.cpu_count())) as pool:
            for case in pyfuncitem.session.items:
                if case.function is test_fn:
                    case.stash[_OUTCOME] = pool.submit(
                        test_fn, **(fixtures | case.callspec.params)
                    )
    pyfuncitem.stash[_OUTCOME].result()
    return True


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with DST. Results must not depend on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/London",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables with tens of thousands of rows."""
    return _tables("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the directory of realistic sample tables ten times the size of those in ``sample_dir``."""
    return _tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a directory of small edge-case tables with ties, gaps, malformed values and skewed keys."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward_tables.generate_tables().items():
        write_table(data_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a directory with an empty Parquet table for each input schema."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLE_SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", [], schema)
    return str(data_dir)


@pytest.fixture(scope="session")
def folders(sample_dir, large_sample_dir, awkward_dir, empty_dir) -> dict[str, str]:
    """Map dataset names to directories, for tests that run on multiple datasets."""
    return {
        "sample": sample_dir,
        "large_sample": large_sample_dir,
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the minimum slice size so that groups in small tables cross slice boundaries, as they do at scale."""
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 1)


@pytest.fixture
def root(tmp_path) -> str:
    """Create an empty output directory for a job."""
    output_dir = tmp_path / "output"
    output_dir.mkdir()
    return str(output_dir)
