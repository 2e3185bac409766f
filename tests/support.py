"""Helpers for building test DataFrames and comparing results."""

import os
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlens.queries import get_equivalent_sql
from orderlens.schemas import (
    CITY_RULES_SCHEMA,
    ORDER_COLUMNS,
    PRODUCTION_SCHEMA,
    STAGING_SCHEMA,
)
from orderlens.sources.exports import HEADER
from orderlens.sources.folders import Folder

MONDAY, TUESDAY, WEDNESDAY = (datetime(2024, 4, day, 6) for day in (1, 2, 3))


class Stop(Exception):
    """Raised to simulate a job being killed."""


def get_dataset_dir(name: str) -> str:
    """Return the directory of the named test dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(rows, schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_staged_df(spark, *rows) -> DataFrame:
    """Build a staging DataFrame whose rows default to the same order and load time."""
    defaults = {"order_id": "ORD-1", "customer_id": "CUST-1", "loaded_at": MONDAY}
    return make_df(spark, STAGING_SCHEMA, [defaults | row for row in rows])


def make_production_df(spark, *rows) -> DataFrame:
    """Build a production DataFrame whose IDs and order numbers default to a sequence from 1."""
    records = [
        {"id": n, "order_id": f"ORD-{n}", "customer_id": "CUST-1", "created_at": MONDAY}
        | row
        for n, row in enumerate(rows, 1)
    ]
    return make_df(spark, PRODUCTION_SCHEMA, records)


def make_rules_df(spark, *rules) -> DataFrame:
    """Build city rules from (pattern, city, range_from, range_to) tuples, in precedence order."""
    rows = [
        (n, low, low, high, pattern, city)
        for n, (pattern, city, low, high) in enumerate(rules, 1)
    ]
    return make_df(spark, CITY_RULES_SCHEMA, rows)


def write_export(path: Path, *lines: dict | str) -> str:
    """Write a CSV file with a header, then order dicts or raw lines, and return its directory."""
    csv_lines = [
        (
            line
            if isinstance(line, str)
            else ",".join(line.get(name, "") for name in ORDER_COLUMNS)
        )
        for line in (HEADER, *lines)
    ]
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(csv_lines), encoding="utf-8")
    return str(path.parent)


def collect_tuples(result, *columns) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_multiset(result, *columns) -> Counter:
    """Collect rows as a multiset, rounding floats to 11 significant digits."""
    return Counter(
        tuple(
            float(f"{value:.11g}") if isinstance(value, float) else value
            for value in row
        )
        for row in collect_tuples(result, *columns)
    )


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        Counter(x) if isinstance(x, list) else collect_multiset(x)
        for x in (actual, expected)
    )
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])


def run_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named query's equivalent SQL in DuckDB, with the dataset's tables as views."""
    sql = get_equivalent_sql(query_name)
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_plans(spark):
    """Yield a list that is filled on exit with the physical plans of queries run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - 100, 0), 100
        )
        return [executions.apply(i) for i in range(executions.size())]

    last_id = max((run.executionId() for run in get_recent_executions()), default=-1)
    plans = []
    yield plans
    plans += [
        run.physicalPlanDescription()
        for run in get_recent_executions()
        if run.executionId() > last_id
    ]


@contextmanager
def stopping_before(monkeypatch, path_fragment: str):
    """Simulate a crash just before publishing a directory whose path contains ``path_fragment``."""
    original_rename = Folder.rename_to

    def rename_or_fail(folder, target):
        if path_fragment in target.path:
            raise Stop(target.path)
        return original_rename(folder, target)

    with monkeypatch.context() as patched:
        patched.setattr(Folder, "rename_to", rename_or_fail)
        yield
