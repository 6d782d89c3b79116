import json
import os
from pathlib import Path

import pytest

from applytics import session
from applytics.sources.files import FileSystem
from applytics.sources.store import Store
from tests import awkward
from tests.support import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="the sets of tables that every job is checked on: awkward, sparse, empty, or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables",
            metafunc.config.getoption("--tables").split(","),
            indirect=True,
            scope="session",
        )


def load_input_tables(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark = session.get_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "2g",
            "spark.sql.shuffle.partitions": "4",
            # The tests run thousands of tiny tasks, which don't benefit from the C2 JIT compiler or large memory pages.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -Xmn300m",
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # Results must not depend on the session time zone, so test with one that observes daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory):
    if request.param == "awkward":
        return request.getfixturevalue("awkward_tables")
    if request.param == "sparse":
        return Tables.write(
            tmp_path_factory.mktemp("sparse"), **awkward.build_sparse_tables()
        )
    if request.param == "empty":
        return Tables.write(tmp_path_factory.mktemp("empty"))
    return load_input_tables(request.param)


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return Tables.write(tmp_path_factory.mktemp("awkward"), **awkward.build_tables())


@pytest.fixture(scope="session")
def sample_tables():
    return load_input_tables("sf0.01")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "the store"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable all small-data optimizations and AQE coalescing, so even tiny shuffles keep multiple partitions."""
    configure(
        {
            session.BROADCAST_NAMES_CONF: "0",
            session.INLINE_RULES_CONF: "0",
            session.LOCAL_CLAIMS_CONF: "0",
        }
    )
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def stop_at(monkeypatch):
    """``stop_at(when)`` makes a job fail once, just before or after it commits a state matching ``when``."""
    create_text = FileSystem.create_text

    def inject_failure(when, published=False):
        def failing_create_text(fs, path, text):
            should_fail = when(json.loads(text))
            if published or not should_fail:
                create_text(fs, path, text)
            if should_fail:
                monkeypatch.setattr(FileSystem, "create_text", create_text)
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(FileSystem, "create_text", failing_create_text)

    return inject_failure


@pytest.fixture
def count_jobs(spark, request):
    """``count_jobs(action)`` returns the number of Spark jobs triggered by the action."""

    def count(action):
        spark.sparkContext.setJobGroup(request.node.name, "")
        try:
            action()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(request.node.name)
        )

    return count
