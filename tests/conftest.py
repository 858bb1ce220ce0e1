import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from geoherald.deployment import Deployment
from geoherald.jobs.outbox import Outbox
from geoherald.session import (
    CHECKPOINT_SETTING,
    build_session,
    scratch_space,
    get_shared_dir,
)
from geoherald.sources.tables import SCHEMAS, to_ddl
from tests.support import samples, store
from tests.support.tables import Tables

_TABLE_WRITERS = {
    "awkward": samples.write_awkward_tables,
    "empty": samples.write_empty_tables,
}
_LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.geoherald.join.broadcast_bytes": "0",
    "spark.geoherald.join.rows_per_salt": "3",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="'awkward', 'empty' or a folder in TEST_DATA_DIR; may be repeated",
    )
    parser.addoption(
        "--no-broadcast",
        action="store_true",
        help="run every join as on large input: shuffled and salted",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables", None) or [
            "awkward",
            "sf0.001",
        ]
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    conf = {
        # Retry failed tasks once to mimic a cluster.
        "spark.master": "local[*,2]",
        # Some tests lose shuffle output far more often than a cluster would.
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # This time zone has a DST transition on 9 March 2025, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    if request.config.getoption("no_broadcast", False):
        conf |= _LARGE_INPUT_CONF
    session = build_session("tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory):
    if request.param not in _TABLE_WRITERS:
        return Tables(Path(os.environ["TEST_DATA_DIR"]) / request.param)
    folder = tmp_path_factory.mktemp(request.param)
    _TABLE_WRITERS[request.param](folder)
    return Tables(folder)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from tuples using the named table's schema."""
    return lambda name, rows: spark.createDataFrame(samples.as_arrow(name, rows)).to(
        StructType.fromDDL(to_ddl(SCHEMAS[name]))
    )


@pytest.fixture
def deployment(tmp_path):
    return Deployment(str(tmp_path / "store"), samples.PREFIX, samples.BUCKET)


@pytest.fixture
def outbox(spark, deployment):
    """Return the outbox of a deployment populated with subscriptions and a few tile files."""
    store.populate_landing_folder(deployment)
    return Outbox(spark, deployment)


@pytest.fixture
def object_store(tmp_path_factory, monkeypatch):
    """Mock local paths as an object store without directory renames. Return a function that lists the recorded calls."""
    return store.mock_object_store(
        monkeypatch, tmp_path_factory.mktemp("calls") / "log"
    )


@pytest.fixture(params=["folders", "objects"])
def any_store(request):
    """Run a test against both the local filesystem and the mock object store."""
    if request.param == "objects":
        request.getfixturevalue("object_store")


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def stored_columns(spark):
    """Yield a function that lists the column names of each intermediate table the test has materialized so far."""
    shared_dir = Path(get_shared_dir(spark))
    existing_paths = set(shared_dir.iterdir())

    def list_columns():
        files = (
            file
            for folder in set(shared_dir.iterdir()) - existing_paths
            for file in folder.rglob("*.parquet")
        )
        return [set(pq.read_schema(file).names) for file in files]

    with scratch_space(spark):
        yield list_columns
