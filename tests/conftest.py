"""Shared fixtures for the Spark session and test datasets."""

import pytest

from orderlens.session import build_session
from orderlens.sources.datasets import read_tables
from orderlens.sources.lookups import create_city_zip_table
from orderlens.sources.warehouse import Warehouse
from tests.awkward_data import write_dataset
from tests.support import get_dataset_dir, make_rules_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry failed tasks once to mimic cluster behaviour.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_dir():
    """Shop dataset with about 15,000 staged rows."""
    return get_dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def large_shop_dir():
    """Shop dataset at 10x scale, for measuring model accuracy on held-out data."""
    return get_dataset_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small tables in which nearly every value is an edge case."""
    return write_dataset(tmp_path_factory.mktemp("awkward"), size=600)


@pytest.fixture(scope="session")
def awkward_inputs(spark, awkward_dir):
    """Edge-case inputs for the cleaning step: staged rows, city rules and zip codes."""
    return read_tables(
        spark, awkward_dir, "raw_orders", "city_rules", "city_zip_mapping"
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Dataset in which every table is empty."""
    return write_dataset(tmp_path_factory.mktemp("empty"), size=0)


@pytest.fixture(params=["shop", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def lookups(spark):
    """Two city rules and the built-in zip codes."""
    rules = make_rules_df(
        spark, ("%pris%", "Paris", "a", "b"), ("berl%", "Berlin", "b", "c")
    )
    return rules, create_city_zip_table(spark)
