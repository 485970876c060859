"""Fixtures shared by all tests."""

import os
from pathlib import Path
from urllib.parse import urlparse

import pytest

from cinefold.session import build_session
from cinefold.sources.scratch import new_scratch_path, scratch_scope
from tests import awkward_catalog, four_films
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test jobs are too short to justify the overhead of the optimizing JIT compiler or call-site tracking.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "4",
            # A UTC+05:45 offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


def _get_sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_catalog.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def four_films_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("four_films"), four_films.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def plan_of(capsys, configured):
    configured({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def scratch_tables(spark):
    """Yield a function that lists the scratch tables the test has created and not yet deleted."""
    with scratch_scope(spark):
        scope_dir = Path(urlparse(new_scratch_path(spark, "probe")).path).parent
        yield lambda: [
            spark.read.parquet(str(table_dir)) for table_dir in scope_dir.glob("rows-*")
        ]


@pytest.fixture
def configured(spark):
    """Override Spark session options for the duration of one test."""
    original_values = {}

    def configure(options):
        for name, value in options.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield configure
    for name, value in original_values.items():
        spark.conf.set(name, value)
