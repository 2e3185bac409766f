"""Batch jobs for ingestion, publishing, reporting and production table maintenance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs import ingest, maintenance, publish, refresh, reporting
from orderlens.plans.profiling import count_table_rows
from orderlens.schemas import PRODUCT_COLUMNS
from orderlens.sources.datasets import (
    read_table,
    read_tables,
    restore_exports,
    table_path,
)
from orderlens.sources.warehouse import Warehouse

_CLEANING_INPUTS = ("raw_orders", "city_rules", "city_zip_mapping")


def import_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV exports and return the landing rows, plus malformed lines in ``bad_line``."""
    warehouse = Warehouse.scratch(spark)
    lines_df = read_table(spark, data_dir, "export_lines")
    ingest.import_exports(
        warehouse, restore_exports(lines_df), "delivery", lines_df.count()
    )
    quarantined_df = warehouse.bad_lines.read().select("bad_line")
    return warehouse.landing.read().unionByName(
        quarantined_df, allowMissingColumns=True
    )


def load_staging(
    spark: SparkSession,
    data_dir: str,
    loaded_at: datetime | None = datetime(2025, 2, 1, 6),
) -> DataFrame:
    """Append the landing rows to staging with a load timestamp and return the staging table."""
    warehouse = Warehouse.scratch(spark)
    history_df, landing_df = read_tables(
        spark, data_dir, "raw_orders", "landing_orders"
    )
    warehouse.staging.append("history", history_df)
    return ingest.load_staging(warehouse, landing_df, "delivery", loaded_at)


def publish_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild production from staging with one cleaned, typed row and surrogate key per order."""
    inputs = read_tables(spark, data_dir, *_CLEANING_INPUTS)
    return publish.publish_orders(Warehouse.scratch(spark), *inputs)


def publish_clean_orders_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the production table using the legacy rules to reproduce historical results."""
    inputs = read_tables(spark, data_dir, *_CLEANING_INPUTS)
    return publish.publish_orders_as_written(Warehouse.scratch(spark), *inputs)


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish staging at line-item grain, with one cleaned row per order and product."""
    inputs = read_tables(spark, data_dir, *_CLEANING_INPUTS)
    return publish.publish_order_lines(Warehouse.scratch(spark), *inputs)


def apply_delivery(
    spark: SparkSession,
    data_dir: str,
    loaded_at: datetime | None = datetime(2025, 2, 1, 6),
) -> DataFrame:
    """Stage and merge the landed delivery, returning dashboard metrics with the previous revenue."""
    warehouse = _create_seeded_warehouse(spark, data_dir, "published_orders")
    history_df, *lookups = read_tables(spark, data_dir, *_CLEANING_INPUTS)
    warehouse.staging.append("history", history_df)
    warehouse.landing.append("delivery", read_table(spark, data_dir, "landing_orders"))
    return refresh.apply_delivery(warehouse, "delivery", *lookups, loaded_at)


def merge_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staging into the production table and return each row with its merge action."""
    inputs = read_tables(spark, data_dir, *_CLEANING_INPUTS)
    return publish.merge_orders(
        _create_seeded_warehouse(spark, data_dir, "published_orders"), *inputs
    )


def update_products_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the product columns of the production table from the latest staged rows."""
    warehouse = _create_seeded_warehouse(spark, data_dir, "published_orders")
    updated_df = maintenance.refresh_columns(
        warehouse, read_table(spark, data_dir, "raw_orders")
    )
    return updated_df.select("id", *PRODUCT_COLUMNS, "was_matched")


def backfill_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing order dates in the production table from parseable staged dates."""
    warehouse = _create_seeded_warehouse(spark, data_dir, "published_orders")
    updated_df = maintenance.backfill_order_dates(
        warehouse, read_table(spark, data_dir, "raw_orders")
    )
    return updated_df.select("id", "order_date", "backfilled")


def fill_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the production table's zip codes using the city-to-zip mapping."""
    warehouse = _create_seeded_warehouse(spark, data_dir, "published_orders")
    updated_df = maintenance.fill_zip_codes(
        warehouse, read_table(spark, data_dir, "city_zip_mapping")
    )
    return updated_df.select("id", "city", "zip_code", "mapped")


def reset_prices(
    spark: SparkSession, data_dir: str, since: datetime | None = datetime(2023, 12, 1)
) -> DataFrame:
    """Null out prices written by a faulty run from ``since`` onward and return the updated table."""
    return maintenance.reset_prices(
        _create_seeded_warehouse(spark, data_dir, "published_orders"), since
    )


def repair_published_orders(
    spark: SparkSession, data_dir: str, since: datetime | None = datetime(2023, 12, 1)
) -> DataFrame:
    """Repair dates, products, recent prices and zip codes, returning the table with changes marked."""
    warehouse = _create_seeded_warehouse(spark, data_dir, "published_orders")
    inputs = read_tables(spark, data_dir, "raw_orders", "city_zip_mapping")
    return maintenance.repair_production(warehouse, *inputs, since=since)


def narrow_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up a table with the legacy schema, narrow its column types and return the result."""
    warehouse = _create_seeded_warehouse(spark, data_dir, "orders_backup")
    return maintenance.narrow_column_types(warehouse, backup_name="wide_orders")


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish dashboard KPIs and metrics by month, category, status and payment method."""
    orders_df = read_table(spark, data_dir, "published_orders")
    return reporting.refresh_dashboard(Warehouse.scratch(spark), orders_df)


def sales_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the measures for every combination of the dashboard's four filters."""
    orders_df = read_table(spark, data_dir, "published_orders")
    return reporting.refresh_slices(Warehouse.scratch(spark), orders_df)


def dashboard_data_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order fact table and its four dimension tables, and return their row counts."""
    inputs = read_tables(spark, data_dir, "published_orders", "city_zip_mapping")
    return count_table_rows(
        reporting.refresh_data_model(Warehouse.scratch(spark), *inputs)
    )


def files_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import, stage, clean and publish the CSV exports, and return the dashboard metrics."""
    lines_df, *lookups = read_tables(
        spark, data_dir, "export_lines", "city_rules", "city_zip_mapping"
    )
    exports_dir = restore_exports(lines_df)
    warehouse_dir = Warehouse.scratch(spark).root
    return refresh.refresh_from_exports(spark, exports_dir, warehouse_dir, *lookups)


def _create_seeded_warehouse(
    spark: SparkSession, data_dir: str, table_name: str
) -> Warehouse:
    """Create a scratch warehouse whose production table is seeded from a dataset table."""
    return Warehouse.scratch(spark, production_from=table_path(data_dir, table_name))
