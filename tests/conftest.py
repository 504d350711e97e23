"""Shared pytest fixtures for the Spark session and test datasets."""

from collections.abc import Callable, Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import generate_edge_case_rows
from tests.support import make_arrow_table, get_dataset_dir, records
from tidemark.scratch import new_scratch_path
from tidemark.session import build_session
from tidemark.sources.datasets import SCHEMAS
from tidemark.sources.outbox import Outbox


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--data-set",
        action="append",
        help="Check the plans on this data set: 'mixed' (the default), 'mixed-<seed>', 'empty', "
        "or a folder in TEST_DATA_DIR. May be repeated.",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--data-set", None) or ["mixed"]
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session in a non-UTC time zone with DST, since results must not depend on the session time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a directory of input tables. ``mixed`` combines the smallest sample with generated edge-case rows."""
    dataset_type, _, seed = request.param.partition("-")
    if dataset_type not in ("mixed", "empty"):
        return get_dataset_dir(request.param)
    output_dir = tmp_path_factory.mktemp(dataset_type)
    edge_case_rows = generate_edge_case_rows(int(seed or 0))
    for table in SCHEMAS:
        rows = (
            records(get_dataset_dir("sf0.001"), table) + edge_case_rows[table]
            if dataset_type == "mixed"
            else []
        )
        pq.write_table(make_arrow_table(table, rows), output_dir / f"{table}.parquet")
    return str(output_dir)


@pytest.fixture
def folder(spark: SparkSession) -> str:
    """Return a unique scratch path for test tables."""
    return new_scratch_path(spark, "test")


@pytest.fixture
def database(spark: SparkSession, folder: str) -> str:
    """Create an empty database in the session catalog and return its name."""
    name = f"test_{folder[-32:]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder}/database'")
    return name


@pytest.fixture
def outbox(spark: SparkSession, folder: str) -> Outbox:
    return Outbox(spark, f"{folder}/outbox")


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark configuration for one test and restore it on teardown."""
    original_conf = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(set_conf: Callable[[dict[str, str]], None]) -> None:
    """Disable auto-broadcast joins and AQE partition coalescing so small inputs are planned like large ones."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
