"""Tests for batch job outputs, validation and failure recovery, using synthetic data."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark import TaskContext

from orderlens.errors import (
    DataQualityError,
    ReconciliationError,
    SchemaError,
    TableError,
)
from orderlens.jobs import ingest, maintenance, publish, reporting
from orderlens.jobs.refresh import apply_delivery, refresh_from_exports
from orderlens.plans import dashboard
from orderlens.plans.cleaning import to_production_rows
from orderlens.schemas import PRODUCT_COLUMNS, PRODUCTION_SCHEMA
from orderlens.sources.datasets import read_table, table_path
from orderlens.sources.tables import SnapshotTable
from orderlens.sources.warehouse import Warehouse
from tests.support import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    Stop,
    assert_same_rows,
    make_production_df,
    make_staged_df,
    stopping_before,
    collect_tuples,
    write_export,
)


@pytest.fixture
def shop(spark, tmp_path, awkward_dir):
    """Return a warehouse whose production table is seeded with the edge-case published orders."""
    return Warehouse(
        spark, tmp_path / "shop", table_path(awkward_dir, "published_orders")
    )


def test_import_requires_complete_delivery_and_is_idempotent(warehouse, tmp_path):
    export_dir = write_export(
        tmp_path / "in" / "a.csv", {"order_id": "ORD-1"}, "cut off"
    )
    with pytest.raises(ReconciliationError, match="lines delivered"):
        ingest.import_exports(warehouse, export_dir, "april", delivered_lines=5)
    assert not warehouse.landing.has("april")

    write_export(tmp_path / "in" / "b.csv", "END")
    for _ in range(2):
        ingest.import_exports(warehouse, export_dir, "april", delivered_lines=5)
    assert collect_tuples(warehouse.landing.read(), "order_id") == [("ORD-1",)]
    assert_same_rows(
        warehouse.bad_lines.read(), [("a.csv", "cut off"), ("b.csv", "END")]
    )


def test_interrupted_or_repeated_load_appends_exactly_once(
    spark, warehouse, monkeypatch
):
    warehouse.staging.append("history", make_staged_df(spark, {"city": " "}))
    landing_df = make_staged_df(spark, {"city": " "}, {"city": " "}).drop("loaded_at")
    landing_df = landing_df.select(*reversed(landing_df.columns))
    landing_copy_dir = warehouse.staging.folder.child("_landing")

    with stopping_before(monkeypatch, "load-april"), pytest.raises(Stop):
        ingest.load_staging(warehouse, landing_df, "april", TUESDAY)
    retained_copies = landing_copy_dir.names("")
    assert (warehouse.staging.read().count(), len(retained_copies)) == (1, 1)

    for loaded_at in (TUESDAY, WEDNESDAY):
        staged_df = ingest.load_staging(warehouse, landing_df, "april", loaded_at)
    assert_same_rows(
        staged_df.select("city", "loaded_at"), [(" ", MONDAY), *[(" ", TUESDAY)] * 2]
    )
    assert landing_copy_dir.names("") == retained_copies


def test_each_row_is_accepted_or_quarantined_once(spark, warehouse):
    staged_df = make_staged_df(
        spark, {"quantity": "-1"}, {"quantity": "two", "ship_date": "TBD"}, {}
    )
    with pytest.raises(DataQualityError, match="1 staged rows"):
        ingest.quarantine_bad_values(warehouse, staged_df, strict=True)
    with pytest.raises(TableError):
        warehouse.read("quarantine.unreadable_orders")

    rejected_df = ingest.quarantine_bad_values(warehouse, staged_df)
    assert collect_tuples(rejected_df, "failing_columns") == [("ship_date,quantity",)]
    accepted_df = warehouse.read("staging.accepted_orders")
    assert_same_rows(accepted_df.union(rejected_df.drop("failing_columns")), staged_df)


@pytest.mark.parametrize(
    "job", [publish.publish_orders, publish.publish_orders_as_written]
)
def test_failed_publish_preserves_previous_snapshot(
    spark, warehouse, lookups, monkeypatch, job
):
    previous_df = warehouse.production.replace(make_production_df(spark, {}, {}))
    staged_df = make_staged_df(spark, {"city": "aPris"})
    with pytest.raises(SchemaError):
        job(warehouse, staged_df.drop("city"), *lookups)
    with stopping_before(monkeypatch, "clean_orders"), pytest.raises(Stop):
        job(warehouse, staged_df, *lookups)
    assert_same_rows(warehouse.production.read(), previous_df)

    job(warehouse, staged_df, *lookups, created_at=TUESDAY)
    stored_df = warehouse.production.read()
    assert collect_tuples(stored_df, "id", "city", "created_at") == [
        (1, "Paris", TUESDAY)
    ]


def test_task_retries_leave_no_id_gaps_or_duplicates(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    orders_df = make_production_df(spark, *[{}] * 50).repartition(3)
    production_df, _ = to_production_rows(
        orders_df.mapInArrow(fail_on_first_attempt, PRODUCTION_SCHEMA)
    )
    stored_df = warehouse.production.replace(
        production_df.mapInArrow(fail_on_first_attempt, production_df.schema)
    )
    assert_same_rows(stored_df.select("id"), orders_df.select("id"))
    assert_same_rows(stored_df.select("order_id"), orders_df.select("order_id"))


def test_merge_is_atomic_and_idempotent(
    spark, shop, awkward_dir, awkward_inputs, monkeypatch
):
    with stopping_before(monkeypatch, "clean_orders"), pytest.raises(Stop):
        publish.merge_orders(shop, *awkward_inputs)
    assert_same_rows(
        shop.production.read(), read_table(spark, awkward_dir, "published_orders")
    )

    merged_df = publish.merge_orders(shop, *awkward_inputs).select(
        *PRODUCTION_SCHEMA.names
    )
    assert_same_rows(shop.production.read(), merged_df)
    publish.merge_orders(shop, *awkward_inputs)
    assert_same_rows(shop.production.read(), merged_df)

    flags = collect_tuples(shop.read("quarantine.keyless_orders"), "data_quality_flags")
    assert set(flags) == {("missing order_id",), ("missing customer_id",)}


@pytest.mark.parametrize("broken_id", [1, None])
def test_duplicate_or_null_primary_key_is_rejected(
    spark, warehouse, lookups, broken_id
):
    orders_df = warehouse.production.replace(
        make_production_df(spark, {}, {"id": broken_id})
    )
    with pytest.raises(DataQualityError, match="filled and unique"):
        publish.validate_production(orders_df, lookups[1])
    with pytest.raises(DataQualityError, match="filled and unique"):
        publish.merge_orders(warehouse, make_staged_df(spark, {}), *lookups)
    assert warehouse.production.versions() == [1]


@pytest.mark.parametrize(
    ("repair", "source", "changed"),
    [
        (maintenance.refresh_columns, "raw_orders", PRODUCT_COLUMNS),
        (maintenance.backfill_order_dates, "raw_orders", ["order_date"]),
        (maintenance.fill_zip_codes, "city_zip_mapping", ["zip_code"]),
    ],
)
def test_repair_persists_result_and_updates_only_target_columns(
    spark, shop, awkward_dir, repair, source, changed
):
    original_df = shop.production.read()
    repaired_df = repair(shop, read_table(spark, awkward_dir, source)).select(
        *PRODUCTION_SCHEMA.names
    )
    assert not repaired_df.exceptAll(original_df).isEmpty()
    assert_same_rows(shop.production.read(), repaired_df)
    assert_same_rows(repaired_df.drop(*changed), original_df.drop(*changed))

    repair(shop, read_table(spark, awkward_dir, source))
    assert_same_rows(shop.production.read(), repaired_df)


@pytest.mark.parametrize(
    "job",
    [
        publish.merge_orders,
        lambda shop, staged_df, *_: maintenance.refresh_columns(shop, staged_df),
        lambda shop, staged_df, *_: maintenance.backfill_order_dates(shop, staged_df),
        lambda shop, *inputs: maintenance.fill_zip_codes(shop, inputs[2]),
    ],
    ids=["merge", "products", "dates", "zips"],
)
def test_job_does_not_overwrite_concurrent_price_reset(
    shop, awkward_inputs, monkeypatch, job
):
    original_replace_flagged = SnapshotTable.replace_flagged

    def reset_and_write(*args):
        maintenance.reset_prices(shop)
        return original_replace_flagged(*args)

    monkeypatch.setattr(SnapshotTable, "replace_flagged", reset_and_write)
    with pytest.raises(TableError, match="another writer"):
        job(shop, *awkward_inputs)
    assert set(collect_tuples(shop.production.read(), "total_price")) == {(None,)}


def test_fill_zip_codes_persists_lookup_and_reports_conflicts(spark, shop, awkward_dir):
    city_zips_df = read_table(spark, awkward_dir, "city_zip_mapping")
    maintenance.fill_zip_codes(shop, city_zips_df)
    assert_same_rows(shop.read("lookup.city_zips"), city_zips_df)
    assert collect_tuples(shop.read("reports.zip_conflicts")) == [("paris", 2, "75000")]


def test_reset_prices_without_cutoff_nulls_all_prices(shop):
    reset_df = maintenance.reset_prices(shop)
    assert reset_df.schema == PRODUCTION_SCHEMA
    assert set(collect_tuples(reset_df, "unit_price", "total_price")) == {(None, None)}


def test_type_narrowing_backs_up_first_and_resumes_after_interruption(
    spark, tmp_path, awkward_dir, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path, table_path(awkward_dir, "orders_backup"))
    original_df = warehouse.production.read()
    with stopping_before(monkeypatch, "clean_orders"), pytest.raises(Stop):
        maintenance.narrow_column_types(warehouse, "first")
    assert_same_rows(warehouse.production.read(), original_df)
    backup_files = warehouse.read("backup.first").inputFiles()

    maintenance.narrow_column_types(warehouse, "first")
    with pytest.raises(TableError, match="exists already"):
        maintenance.narrow_column_types(warehouse, "first")
    assert warehouse.read("backup.first").inputFiles() == backup_files
    narrowed_df = warehouse.production.read()
    rejected_df = warehouse.read("quarantine.oversized_prices")
    assert narrowed_df.schema == PRODUCTION_SCHEMA
    assert not rejected_df.isEmpty()
    assert_same_rows(rejected_df, original_df.join(narrowed_df, "id", "left_anti"))
    assert_same_rows(warehouse.read("backup.first"), original_df)


def test_repair_with_wide_column_types_is_resumable_and_idempotent(
    spark, tmp_path, awkward_dir, awkward_inputs, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path, table_path(awkward_dir, "orders_backup"))
    original_df = warehouse.production.read()
    inputs = awkward_inputs[::2]
    with stopping_before(monkeypatch, "clean_orders"), pytest.raises(Stop):
        maintenance.repair_production(warehouse, *inputs)
    assert_same_rows(warehouse.production.read(), original_df)

    repaired_df = maintenance.repair_production(warehouse, *inputs)
    assert warehouse.production.read().schema == PRODUCTION_SCHEMA
    assert_same_rows(warehouse.read("backup.before_repair_0"), original_df)
    assert not repaired_df.filter("changed_columns <> ''").isEmpty()
    rerun_df = maintenance.repair_production(warehouse, *inputs)
    assert set(collect_tuples(rerun_df, "changed_columns")) == {("",)}


def test_delivery_is_applied_exactly_once_despite_interruptions(
    spark, warehouse, lookups, monkeypatch
):
    warehouse.production.replace(make_production_df(spark, {"total_price": Decimal(5)}))
    delivery_rows = [
        {"total_price": "7"},
        {"order_id": "ORD-2", "total_price": "1"},
        {"order_id": ""},
    ]
    warehouse.landing.append("april", make_staged_df(spark, *delivery_rows))
    for stage, expected_landing_count in (
        ("raw_orders", 3),
        ("clean_orders", 0),
        ("figures", 0),
    ):
        with stopping_before(monkeypatch, f"/{stage}/"), pytest.raises(Stop):
            apply_delivery(warehouse, "april", *lookups)
        assert warehouse.landing.read().count() == expected_landing_count

    kpis_df = apply_delivery(warehouse, "april", *lookups).filter("panel = 'kpi'")
    assert collect_tuples(kpis_df, "revenue", "previous_revenue") == [(8, 5)]
    assert warehouse.staging.read().count() == 3
    assert warehouse.read("quarantine.keyless_orders").count() == 1


def test_incomplete_metrics_do_not_overwrite_dashboard(spark, warehouse, monkeypatch):
    orders_df = make_production_df(spark, {"total_price": Decimal(5)})
    previous_df = reporting.refresh_dashboard(warehouse, orders_df)
    monkeypatch.setattr(
        dashboard, "dashboard_figures", lambda _: previous_df.filter("panel <> 'month'")
    )
    with pytest.raises(ReconciliationError, match="revenue per panel"):
        reporting.refresh_dashboard(warehouse, orders_df)
    assert_same_rows(warehouse.read("dashboard.figures"), previous_df)


def test_star_schema_has_unique_keys_and_referential_integrity(
    spark, shop, awkward_dir
):
    city_zips_df = read_table(spark, awkward_dir, "city_zip_mapping")
    model = reporting.refresh_data_model(shop, shop.production.read(), city_zips_df)
    facts = model["fact_orders"].toArrow()
    for foreign_key in [name for name in facts.schema.names if name.endswith("_key")]:
        dimension = foreign_key.split("_")[-2]
        keys = collect_tuples(model[f"dim_{dimension}"], f"{dimension}_key")
        assert len(keys) == len(set(keys))
        assert set(collect_tuples(facts, foreign_key)) - set(keys) == {(None,)}

    sunday = model["dim_date"].filter("date_key = '2023-04-30'").first()
    assert tuple(sunday)[1:] == (2023, 2, 4, date(2023, 4, 1), 7, True)


def test_pipeline_resumes_from_any_stage_and_ingests_each_file_once(
    spark, warehouse, lookups, tmp_path, monkeypatch
):
    first_order = {
        "order_id": "ORD-1",
        "customer_id": "CUST-1",
        "total_price": "$10.00",
    }
    second_order = first_order | {"order_id": "ORD-2"}
    export_dir = write_export(
        tmp_path / "in" / "a.csv", first_order, first_order, "cut off", second_order
    )

    def refresh_and_collect_kpis(loaded_at: datetime):
        metrics_df = refresh_from_exports(
            spark, export_dir, warehouse.root, *lookups, loaded_at
        )
        return collect_tuples(metrics_df.filter("panel = 'kpi'"), "revenue", "orders")

    for stage in ("bad_lines", "raw_orders", "clean_orders", "figures"):
        with stopping_before(monkeypatch, f"/{stage}/"), pytest.raises(
            Exception, match=stage
        ):
            refresh_and_collect_kpis(MONDAY)
    assert refresh_and_collect_kpis(TUESDAY) == [(20, 2)]
    assert collect_tuples(warehouse.staging.read(), "loaded_at") == [(MONDAY,)] * 3

    write_export(tmp_path / "in" / "b.csv", second_order | {"total_price": "25"})
    assert refresh_and_collect_kpis(WEDNESDAY) == [(35, 2)]
    assert (warehouse.staging.read().count(), warehouse.bad_lines.read().count()) == (
        4,
        1,
    )
