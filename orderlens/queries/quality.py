"""Data quality checks for missing keys, unparseable values, conflicts and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlens.functions.numbers import MONEY_SYMBOLS
from orderlens.jobs import ingest, publish
from orderlens.plans import (
    amounts,
    cleaning,
    customers,
    legacy,
    products,
    quality,
    sales,
)
from orderlens.schemas import PRICE_COLUMNS
from orderlens.sources.datasets import read_table, read_tables
from orderlens.sources.warehouse import Warehouse


def flag_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key columns of every staged row, flagging rows with a missing key."""
    return quality.flag_missing_key_rows(read_table(spark, data_dir, "raw_orders"))


def classify_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify landing rows as new, changed or already delivered before loading them."""
    return quality.landing_verdicts(
        *read_tables(spark, data_dir, "landing_orders", "raw_orders")
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders in staging and the columns in which they conflict."""
    return quality.find_key_conflicts(read_table(spark, data_dir, "raw_orders"))


def link_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that are linked by shared orders in staging."""
    return customers.find_linked_customers(read_table(spark, data_dir, "raw_orders"))


def quarantine_bad_values(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine staged rows with an unparseable date or number and return each invalid value."""
    staging_df = read_table(spark, data_dir, "raw_orders")
    quarantined_df = ingest.quarantine_bad_values(
        Warehouse.scratch(spark), staging_df, strict
    )
    return quality.explode_invalid_values(quarantined_df)


def negative_quantity_rows(
    spark: SparkSession, data_dir: str, quantity: int = -1
) -> DataFrame:
    """Return staged rows with the given quantity (default -1) to review as errors or refunds."""
    return amounts.filter_by_quantity(
        read_table(spark, data_dir, "raw_orders"), quantity
    )


def irregular_total_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find total prices that are still non-numeric after stripping dollar signs."""
    staging_df = read_table(spark, data_dir, "raw_orders")
    non_numeric_df = amounts.find_non_numeric_amounts(
        staging_df, ["total_price"], ["$"]
    )
    return non_numeric_df.select(col("value").alias("total_price"))


def unparseable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that are still non-numeric after stripping dollar signs, commas and parentheses."""
    staging_df = read_table(spark, data_dir, "raw_orders")
    non_numeric_df = amounts.find_non_numeric_amounts(
        staging_df, PRICE_COLUMNS, MONEY_SYMBOLS
    )
    return non_numeric_df.withColumnRenamed("value", "problematic_value")


def preview_price_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview 20 staged prices before and after stripping symbols."""
    return amounts.preview_prices(read_table(spark, data_dir, "raw_orders"))


def price_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and amount of price differences between the legacy and corrected rules."""
    return amounts.compare_price_rules(read_table(spark, data_dir, "raw_orders"))


def migration_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly row counts and revenue under the legacy and corrected rules."""
    inputs = read_tables(
        spark, data_dir, "raw_orders", "city_rules", "city_zip_mapping"
    )
    legacy_df = legacy.clean_orders_as_written(*inputs)
    corrected_df = cleaning.clean_orders(*inputs)
    return sales.compare_monthly_revenue(legacy_df, corrected_df)


def product_spot_check(
    spark: SparkSession, data_dir: str, product_name: str = "Quolm Headset 215"
) -> DataFrame:
    """Return the published quantities and prices for one product."""
    return products.get_product_rows(
        read_table(spark, data_dir, "published_orders"), product_name
    )


def total_price_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find production rows whose total does not equal quantity times unit price."""
    return amounts.find_total_mismatches(
        read_table(spark, data_dir, "published_orders")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit prices that are a factor of ten above or below their product's median."""
    return amounts.find_price_outliers(read_table(spark, data_dir, "published_orders"))


def compare_with_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production rows added, removed or changed since the backup."""
    return quality.diff_against_backup(
        *read_tables(spark, data_dir, "published_orders", "orders_backup")
    )


def validate_published_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine acceptance checks on the production table and report failing rows per check."""
    inputs = read_tables(spark, data_dir, "published_orders", "city_zip_mapping")
    return publish.validate_production(*inputs)
