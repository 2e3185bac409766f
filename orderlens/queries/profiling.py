"""Data profiling queries: row counts, column domains, value frequencies and formats."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.grouping import distinct_spellings
from orderlens.plans import history, products, profiling
from orderlens.schemas import (
    DATE_COLUMNS,
    ORDER_COLUMNS,
    PRICE_COLUMNS,
    PRODUCT_COLUMNS,
    STAGING_SCHEMA,
    require_schema,
)
from orderlens.sources.datasets import read_table

# Columns to profile by distinct value and by format, respectively.
DOMAIN_COLUMNS = (
    *DATE_COLUMNS,
    "quantity",
    "discount_code",
    "payment_method",
    "city",
    "zip_code",
    "order_status",
)
FORMATTED_COLUMNS = (*DATE_COLUMNS, "quantity", *PRICE_COLUMNS, "zip_code")


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the landing, staging and production tables."""
    table_names = ("landing_orders", "raw_orders", "published_orders")
    return profiling.count_table_rows(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staging schema, then profile nulls, blanks and whitespace padding per column."""
    staging_df = read_table(spark, data_dir, "raw_orders")
    require_schema(staging_df, STAGING_SCHEMA, "raw_orders")
    return profiling.profile_text_columns(staging_df, ORDER_COLUMNS)


def published_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and non-null values in each production column."""
    return profiling.profile_nulls(
        read_table(spark, data_dir, "published_orders"), ORDER_COLUMNS
    )


def column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct values of each staging column that needs cleaning rules."""
    return profiling.compute_column_domains(
        read_table(spark, data_dir, "raw_orders"), DOMAIN_COLUMNS
    )


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of product id, category and name in staging."""
    return distinct_spellings(
        read_table(spark, data_dir, "raw_orders"), PRODUCT_COLUMNS
    )


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve conflicting staged values to one name and one category per product."""
    return products.build_product_master(read_table(spark, data_dir, "raw_orders"))


def unit_price_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw unit price in staging with its frequency and rank."""
    return profiling.rank_value_frequencies(
        read_table(spark, data_dir, "raw_orders"), "unit_price"
    )


def top_total_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent raw total prices in staging."""
    return profiling.get_most_frequent_values(
        read_table(spark, data_dir, "raw_orders"), "total_price"
    )


def value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of staged dates, numbers and zip codes."""
    return profiling.profile_value_formats(
        read_table(spark, data_dir, "raw_orders"), FORMATTED_COLUMNS
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each order's status history from successive loads."""
    return history.build_status_history(read_table(spark, data_dir, "raw_orders"))


def order_arrival_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival and update lag per order month, and count orders that arrived or changed late."""
    return history.compute_arrival_lags(read_table(spark, data_dir, "raw_orders"))
