import os
from pathlib import Path

import pytest

from duebook.session import build_session
from duebook.sources.files import Location
from duebook.workspace import Workspace

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "2m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, tmp_path)


@pytest.fixture
def workspace(folder):
    return Workspace(folder / "workspace")


@pytest.fixture
def listing_jobs(spark):
    """Return a callable that counts the parallel file listing jobs run so far in this test."""
    counter = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_PARALLEL_LISTING_JOB_COUNT()
    )
    initial_count = counter.getCount()
    return lambda: counter.getCount() - initial_count


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
