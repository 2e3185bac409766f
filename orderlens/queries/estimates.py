"""Approximate queries based on sketches, and on models evaluated against holdout data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs import reporting, training
from orderlens.models import segments
from orderlens.plans import sketches
from orderlens.schemas import KEY_COLUMNS, ORDER_COLUMNS
from orderlens.sources.datasets import read_table, read_tables
from orderlens.sources.warehouse import Warehouse

# Columns where guest accounts, placeholder ids and default values show up as heavy hitters.
WATCHED_COLUMNS = (*KEY_COLUMNS, "product_id", "total_price", "city")


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each staging column."""
    return sketches.estimate_column_cardinalities(
        read_table(spark, data_dir, "raw_orders"), ORDER_COLUMNS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which values make up at least 0.2% of an id, price or city column in staging."""
    return sketches.estimate_frequent_values(
        read_table(spark, data_dir, "raw_orders"), WATCHED_COLUMNS
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, yearly and overall order and customer counts from stored monthly sketches."""
    orders_df = read_table(spark, data_dir, "published_orders")
    sketches_df = reporting.refresh_id_sketches(Warehouse.scratch(spark), orders_df)
    return sketches.estimate_active_per_period(sketches_df)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unit and total price quantiles for each category."""
    return sketches.estimate_price_quantiles(
        read_table(spark, data_dir, "published_orders")
    )


def learn_city_spellings(
    spark: SparkSession, data_dir: str, held_out_from: date = date(2023, 10, 1)
) -> DataFrame:
    """Predict the city for each spelling using a model trained on manually labelled spellings."""
    inputs = read_tables(spark, data_dir, "city_reviews", "raw_orders")
    return training.train_city_spelling_model(
        Warehouse.scratch(spark), *inputs, held_out_from
    )


def impute_missing_categories(
    spark: SparkSession, data_dir: str, held_out_from: datetime = datetime(2023, 7, 1)
) -> DataFrame:
    """Predict categories from product names for uncategorized and recent rows."""
    orders_df = read_table(spark, data_dir, "published_orders")
    return training.impute_categories(
        Warehouse.scratch(spark), orders_df, held_out_from
    )


def predict_failed_orders(
    spark: SparkSession, data_dir: str, held_out_from: date = date(2023, 7, 1)
) -> DataFrame:
    """Predict each recent order's risk of being cancelled or returned."""
    orders_df = read_table(spark, data_dir, "published_orders")
    return training.predict_failed_orders(
        Warehouse.scratch(spark), orders_df, held_out_from
    )


def forecast_revenue(
    spark: SparkSession, data_dir: str, start: date = date(2023, 7, 1)
) -> DataFrame:
    """Return a six-month forecast of monthly revenue per category, alongside actuals."""
    orders_df = read_table(spark, data_dir, "published_orders")
    return training.forecast_revenue(Warehouse.scratch(spark), orders_df, start)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(read_table(spark, data_dir, "published_orders"))
