import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from doortally.jobs.warehouse import Warehouse
from doortally.operators.ordered import HOT_GROUP_SETTING
from doortally.session import build_session
from doortally.sources.feeds import Source
from tests import awkward
from tests.rows import write_source


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # DST starts in this time zone partway through the sample data. Results must not be affected.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("doortally-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return a function that maps a scale factor, such as ``sf0.01``, to its sample data folder."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return lambda scale_factor: os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def hot_spark(spark):
    """Return a session that treats even tiny groups as skewed, with AQE coalescing disabled so that they stay split."""
    session = spark.newSession()
    session.conf.set(HOT_GROUP_SETTING, "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def source_of(spark, tmp_path_factory):
    """Return a factory that builds a ``Source`` from lists of rows, keyed by table name."""
    return lambda **tables: Source(
        spark, write_source(tmp_path_factory.mktemp("source"), **tables)
    )


@pytest.fixture
def target(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "target"))


@pytest.fixture(scope="session")
def ahead(request, spark):
    """Precompute results for the selected cases of a parametrized test, since small Spark jobs leave most cores idle.

    ``ahead(test_func, run_case)`` submits ``run_case`` to a thread pool for each case and returns a function
    that maps a case's parameters to its result.
    """
    pool = ThreadPoolExecutor(6)

    def submit_cases(test_func, run_case):
        cases = [
            tuple(item.callspec.params.values())
            for item in request.session.items
            if item.obj is test_func
        ]
        futures = {case: pool.submit(run_case, *case) for case in cases}
        return lambda *case: futures[case].result()

    yield submit_cases
    pool.shutdown(cancel_futures=True)
