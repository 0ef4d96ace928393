import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from beckon.session import build_session, create_local_dataframe
from beckon.storage.store import Store, open_output_store
from tests.odd_tables import make_edge_case_tables
from tests.support import write_exports


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("beckon tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the directory of sample tables large enough for statistical checks."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def exports(tmp_path_factory):
    """Return a factory that writes rows, keyed by table name, to a new input directory. Omitted tables are empty."""
    return lambda **tables: write_exports(tmp_path_factory.mktemp("exports"), **tables)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return open_output_store(spark, str(tmp_path / "store"))


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark SQL settings."""

    @contextmanager
    def override_conf(settings: dict[str, str]) -> Iterator[None]:
        original_settings = {key: spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def many_partitions(configured) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins so small tables behave like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(settings):
        yield
