"""Queries that run each cleaning step in isolation to compare raw and cleaned values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import cities, city_names, cleaning, legacy
from orderlens.schemas import DATE_COLUMNS, KEY_COLUMNS, PRICE_COLUMNS, PRODUCT_COLUMNS
from orderlens.sources.datasets import read_table, read_tables


def latest_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staging to the most recently loaded row per order and trim its keys."""
    latest_df = cleaning.latest_versions(read_table(spark, data_dir, "raw_orders"))
    return cleaning.clean_columns(latest_df, KEY_COLUMNS)


def number_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, gapless surrogate keys to distinct (order_id, customer_id) pairs."""
    return cleaning.number_key_pairs(read_table(spark, data_dir, "raw_orders"))


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order and ship dates from mixed formats."""
    return _clean_with_raw_copies(spark, data_dir, DATE_COLUMNS)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim product ids, categories and names, converting blanks to null."""
    products_df = read_table(spark, data_dir, "raw_orders").select(
        *KEY_COLUMNS, *PRODUCT_COLUMNS
    )
    return cleaning.clean_columns(products_df, PRODUCT_COLUMNS)


def clean_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse quantities as integers; negative values are refunds."""
    return _clean_with_raw_copies(spark, data_dir, ["quantity"])


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse unit and total prices, handling currency symbols, parentheses and both separator styles."""
    return _clean_with_raw_copies(spark, data_dir, PRICE_COLUMNS)


def clean_prices_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse unit and total prices using the legacy rules."""
    prices_df = cleaning.select_with_raw_copies(
        read_table(spark, data_dir, "raw_orders"), PRICE_COLUMNS
    )
    return prices_df.withColumns(
        {name: legacy.price_as_written(name) for name in PRICE_COLUMNS}
    )


def clean_discount_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize discount codes to upper case, or null if no code was used."""
    return _clean_with_raw_copies(spark, data_dir, ["discount_code"])


def clean_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize payment methods to the eight canonical values."""
    return _clean_with_raw_copies(spark, data_dir, ["payment_method"])


def clean_order_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize order statuses to the six canonical values."""
    return _clean_with_raw_copies(spark, data_dir, ["order_status"])


def clean_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct city names using the first matching spelling rule."""
    staging_df, rules_df = read_tables(spark, data_dir, "raw_orders", "city_rules")
    return cities.with_clean_city(
        cleaning.select_with_raw_copies(staging_df, ["city"]), rules_df
    )


def standardize_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove punctuation, country codes and single typos from cities using only the known city list."""
    staging_df, city_zips_df = read_tables(
        spark, data_dir, "raw_orders", "city_zip_mapping"
    )
    return city_names.with_standard_city(
        cleaning.select_with_raw_copies(staging_df, ["city"]), city_zips_df
    )


def clean_orders_with_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned orders before publishing, including the load timestamp and quality flag."""
    inputs = read_tables(
        spark, data_dir, "raw_orders", "city_rules", "city_zip_mapping"
    )
    return cleaning.clean_orders(*inputs)


def _clean_with_raw_copies(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    staging_df = read_table(spark, data_dir, "raw_orders")
    return cleaning.clean_columns(
        cleaning.select_with_raw_copies(staging_df, columns), columns
    )
