"""Shared fixtures for the Spark session and test data folders."""

import pytest

from commitlake import Warehouse, build_session
from commitlake.plans.derived import backfill_contributor_summary
from commitlake.sources.warehouse import open_working_copy
from tests import samples
from tests.support import write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("odd"), samples.make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def example_folder(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("example"), samples.EXAMPLE_TABLES)


@pytest.fixture(scope="session")
def example(spark, example_folder, tmp_path_factory):
    """Return the six example tables, with the contributor summary backfilled."""
    _, example_warehouse = open_working_copy(
        spark, example_folder, tmp_path_factory.mktemp("filled")
    )
    backfill_contributor_summary(example_warehouse)
    return example_warehouse.current()


@pytest.fixture
def warehouse(spark, example, tmp_path):
    """Return an isolated per-test warehouse initialized from the example tables."""
    return Warehouse(spark, tmp_path / "warehouse", example.folders)
