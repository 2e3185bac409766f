"""Tests for the CLI, using a synthetic order export."""

from datetime import date
from decimal import Decimal

import pytest

from orderlens.cli import main
from orderlens.queries import get_all_queries
from orderlens.schemas import PRODUCTION_SCHEMA
from orderlens.sources.datasets import read_table
from orderlens.streaming.revenue import LiveRevenue
from tests.support import (
    Stop,
    assert_same_rows,
    make_production_df,
    run_sql,
    make_staged_df,
    stopping_before,
    collect_tuples,
    write_export,
)

ORDER = {
    "order_id": "ORD-1",
    "customer_id": "CUST-1",
    "order_date": "3/5/2024",
    "total_price": "USD 12.50",
    "city": "eBrlin",
}


@pytest.fixture
def exports(tmp_path):
    return ["--exports", write_export(tmp_path / "in" / "orders.csv", ORDER, ORDER)]


def test_runs_each_pipeline_step_from_import_to_dashboard(warehouse, exports):
    def run_cli(*args):
        return main([*args, "--warehouse", warehouse.root])

    assert run_cli("publish") == 1
    assert run_cli("import", *exports, "--load-id", "march") == 0
    assert [
        run_cli("stage", "--load-id", "march"),
        run_cli("stage", "--load-id", "march"),
    ] == [0, 0]
    assert (warehouse.landing.read().count(), warehouse.staging.read().count()) == (
        0,
        2,
    )
    assert run_cli("publish", "--merge") == 0
    assert run_cli("publish", "--strict") == 0
    assert collect_tuples(warehouse.production.read(), "city", "zip_code") == [
        ("Berlin", "10115")
    ]
    assert run_cli("validate") == 0
    assert run_cli("dashboard") == 0
    assert set(collect_tuples(warehouse.read("dashboard.figures"), "revenue")) == {
        (12.5,)
    }
    assert [run_cli("backup", "march"), run_cli("backup", "march")] == [0, 1]


def test_watch_and_refresh_share_staging_table(warehouse, exports, shop_dir):
    options = ["--warehouse", warehouse.root, "--lookups", shop_dir]
    assert main(["watch", *exports, *options]) == 0
    assert collect_tuples(LiveRevenue(warehouse).read(), "row_count", "revenue") == [
        (1, 12.5)
    ]
    assert main(["refresh", *exports, *options]) == 0
    assert (warehouse.staging.read().count(), warehouse.production.read().count()) == (
        2,
        1,
    )
    assert main(["validate", *options]) == 1


def test_lists_queries_and_writes_full_result(spark, shop_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(get_all_queries())
    output = str(tmp_path / "result")
    assert (
        main(["query", "monthly_revenue", "--data", shop_dir, "--output", output]) == 0
    )
    expected = run_sql(shop_dir, "monthly_revenue")
    assert_same_rows(spark.read.parquet(output), expected)


def test_staging_directly_from_exports_leaves_no_landing_data(warehouse, exports):
    for _ in range(2):
        assert (
            main(
                ["stage", *exports, "--load-id", "march", "--warehouse", warehouse.root]
            )
            == 0
        )
    assert warehouse.staging.read().count() == 2
    assert not warehouse.landing.folder.exists()
    assert warehouse.staging.folder.child("_landing").names("") == []


@pytest.mark.parametrize(
    ("command", "column", "repaired"),
    [
        (["repair", "products"], "product_name", "Kettle"),
        (["repair", "order-dates"], "order_date", date(2024, 3, 5)),
        (["repair", "zip-codes"], "zip_code", "10115"),
        (["repair", "prices"], "total_price", 12.5),
        (["repair", "prices", "--since", "2024-04-02"], "total_price", 5),
        (["reset-prices", "--since", "2024-04-01"], "total_price", None),
        (["reset-prices", "--since", "2024-04-02"], "total_price", 5),
        (["reset-prices", "--all"], "total_price", None),
    ],
)
def test_repair_updates_production_table(spark, warehouse, command, column, repaired):
    warehouse.staging.append(
        "march", make_staged_df(spark, ORDER | {"product_name": " Kettle "})
    )
    original_df = make_production_df(
        spark, {"city": "Berlin", "total_price": Decimal(5)}
    )
    warehouse.production.replace(original_df)
    assert main([*command, "--warehouse", warehouse.root]) == 0
    warehouse.register_production("shop.repaired")
    for stored_df in (warehouse.production.read(), spark.table("shop.repaired")):
        assert stored_df.columns == original_df.columns
        assert collect_tuples(stored_df, column) == [(repaired,)]
        assert_same_rows(stored_df.drop(column), original_df.drop(column))


def test_interrupted_schema_narrowing_resumes_from_backup(
    spark, warehouse, awkward_dir, monkeypatch
):
    warehouse.save(
        "production.clean_orders", read_table(spark, awkward_dir, "orders_backup")
    )
    command = ["narrow", "wide", "--warehouse", warehouse.root]
    with stopping_before(monkeypatch, "clean_orders"), pytest.raises(Stop):
        main(command)
    assert main(command) == 0
    assert warehouse.production.read().schema == PRODUCTION_SCHEMA
