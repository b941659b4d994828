"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetlens.session import build_session
from fleetlens.sources.dataset import TABLES
from tests.building import append_parquet_file
from tests.odd_data import make_edge_case_tables
from tests.stopping import install_failure_hooks


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A local session with a large UTC offset, to catch results that depend on the time zone."""
    spark_conf = {
        "spark.driver.memory": "3g",
        # The queries are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def stoppable_jobs() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        install_failure_hooks(patch)
        yield


@pytest.fixture(scope="session")
def sample_data() -> str:
    """A dataset of a few dozen drones over ten weeks."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the dataset sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """A small dataset of edge-case rows."""
    return _write_dataset(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """A dataset of empty tables."""
    return _write_dataset(tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLES, []))


@pytest.fixture(params=["sample_data", "odd_data"])
def any_data(request) -> str:
    """Parametrize a test over the non-empty datasets."""
    return request.getfixturevalue(request.param)


def _write_dataset(directory: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        append_parquet_file(directory / f"{name}.parquet", TABLES[name], rows)
    return str(directory)
