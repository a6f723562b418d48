"""Shared fixtures for the Spark session, warehouse and test datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.session import build_session
from tallyhouse.warehouse import Warehouse
from tests.odd_data import write_dataset
from tests.support import get_dataset_folder


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a DST time zone to expose any time zone dependence."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def small_files(monkeypatch):
    """Lower the minimum rows per file so that small tables are written like large ones."""
    monkeypatch.setattr("tallyhouse.sources.tables.MIN_ROWS_PER_FILE", 10)


@pytest.fixture
def settings(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Return the paths of the sample, edge-case and empty datasets."""
    return {
        "retail": get_dataset_folder("sf0.001"),
        "odd": write_dataset(tmp_path_factory.mktemp("odd"), size=500),
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), size=0),
    }


@pytest.fixture(scope="module")
def query_results(request, spark, datasets):
    """Yield a result future for each (`query`, `dataset`) pair in the module's selected tests.

    Queries run concurrently because a single small query leaves most cores idle.
    """

    def run_query(query, dataset):
        return query(spark, datasets[dataset]).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["query"], item.callspec.params["dataset"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)
