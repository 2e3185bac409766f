"""Streaming jobs, each run to completion over a full table in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.schemas import STAGING_WITH_FILE_SCHEMA
from orderlens.sources.datasets import (
    read_table,
    read_tables,
    restore_exports,
    table_path,
)
from orderlens.sources.exports import read_lines
from orderlens.sources.warehouse import Warehouse
from orderlens.streaming.imports import start_import
from orderlens.streaming.monitors import LiveLoadQuality, LiveUnknownCities
from orderlens.streaming.orders import LiveOrders
from orderlens.streaming.replay import compute_files_per_batch, replay_staging
from orderlens.streaming.revenue import LiveRevenue

REPLAY_BATCHES = 3


def stream_import_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV exports into staging and return valid rows with their file name and load timestamp."""
    warehouse = Warehouse.scratch(spark)
    exports_dir = restore_exports(read_table(spark, data_dir, "export_lines"))
    files_per_batch = compute_files_per_batch(
        len(read_lines(spark, exports_dir).inputFiles()), REPLAY_BATCHES
    )
    staging = warehouse.loads("staging.raw_orders", STAGING_WITH_FILE_SCHEMA)
    start_import(
        warehouse, exports_dir, staging, files_per_batch=files_per_batch
    ).awaitTermination()
    return staging.read()


def stream_clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and upsert staged rows as they arrive, keeping the latest version of each order."""
    lookups = read_tables(spark, data_dir, "city_rules", "city_zip_mapping")
    return _replay_and_read(
        LiveOrders(Warehouse.scratch(spark), *lookups), spark, data_dir
    )


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly revenue incrementally, retracting corrected orders from their previous months."""
    return _replay_and_read(LiveRevenue(Warehouse.scratch(spark)), spark, data_dir)


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of rows, missing keys and unparseable values per load date."""
    return _replay_and_read(LiveLoadQuality(Warehouse.scratch(spark)), spark, data_dir)


def stream_unknown_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a review list of incoming city names that the rules do not resolve to a known city."""
    lookups = read_tables(spark, data_dir, "city_rules", "city_zip_mapping")
    return _replay_and_read(
        LiveUnknownCities(Warehouse.scratch(spark), *lookups), spark, data_dir
    )


def _replay_and_read(
    job: LiveOrders | LiveRevenue | LiveLoadQuality | LiveUnknownCities,
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    staging_stream = replay_staging(
        spark, table_path(data_dir, "raw_orders"), REPLAY_BATCHES
    )
    job.start(staging_stream).awaitTermination()
    return job.read()
