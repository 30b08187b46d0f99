import os
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest

from stayhouse.catalog import all_queries
from stayhouse.session import build_session
from stayhouse.sources.drop_folder import DropFolder
from stayhouse.storage.scratch import materialize
from stayhouse.storage.warehouse import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import get_sample_dataset_dir, write_dataset

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
MAX_CONCURRENT_QUERIES = 4


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="awkward",
        help="comma-separated datasets for the end-to-end tests: awkward, awkward-<seed>, empty, "
        "or a folder in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("datasets").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a non-UTC time zone to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.default.parallelism": "3",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    name, _, seed = request.param.partition("-")
    if name == "awkward":
        return write_dataset(
            tmp_path_factory.mktemp(name), generate_edge_case_tables(int(seed or 0))
        )
    if name == "empty":
        return write_dataset(tmp_path_factory.mktemp(name), {})
    return get_sample_dataset_dir(request.param)


@pytest.fixture(autouse=True)
def empty_results_of_the_empty_dataset(request, monkeypatch):
    if (
        "data_dir" in request.fixturenames
        and request.node.callspec.params["data_dir"] == "empty"
    ):
        monkeypatch.setattr("tests.support.tables.EMPTY_IS_EXPECTED", True)


@pytest.fixture(scope="session")
def answers(request, spark, data_dir):
    """Run the queries needed by the selected tests concurrently, since each is too small to use all cores."""
    query_names = {
        item.callspec.params["answer"]
        for item in request.session.items
        if "answer" in item.fixturenames
    }
    queries = {
        name: query
        for name, query in reversed(all_queries().items())
        if name in query_names
    }

    def run_query(name):
        return materialize(queries[name](spark, data_dir), name)

    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {name: pool.submit(run_query, name) for name in queries}


@pytest.fixture
def answer(request, answers):
    """Return the result of the query that the test selects with `use_query_result`."""
    return answers[request.param].result()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of a realistic dataset for accuracy checks."""
    return get_sample_dataset_dir("sf0.01")


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)


@pytest.fixture
def drop(spark, tmp_path):
    """Return a helper that writes {relative path: text or bytes} to a drop folder in order and returns the folder."""
    mtimes = count(1_700_000_000)

    def write_files(files):
        for name, content in files.items():
            path = tmp_path / "drop" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
            os.utime(path, (0, next(mtimes)))
        return DropFolder(spark, str(tmp_path / "drop"))

    return write_files
