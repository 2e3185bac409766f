"""Queries for maintaining the city spelling rules and the city-to-zip mapping."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import cities, spellings
from orderlens.sources.datasets import read_table, read_tables

_INPUT_TABLES = ("raw_orders", "city_rules", "city_zip_mapping")


def preview_city_rules(
    spark: SparkSession, data_dir: str, batch: str | None = None
) -> DataFrame:
    """Dry-run the city rules, returning each staged spelling with its cleaned value."""
    return cities.preview_rules(
        *read_tables(spark, data_dir, "raw_orders", "city_rules"), batch
    )


def city_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rule matches, applies or is overridden, to find unused or conflicting rules."""
    return cities.compute_rule_usage(
        *read_tables(spark, data_dir, "raw_orders", "city_rules")
    )


def review_clean_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cleaned cities and whether each has a mapped zip code."""
    return cities.cities_after_cleaning(*read_tables(spark, data_dir, *_INPUT_TABLES))


def zip_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the exported zip code matches the mapped one for each city."""
    return cities.zip_agreement(*read_tables(spark, data_dir, *_INPUT_TABLES))


def suggest_city_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known city within edit distance 2 for each unknown spelling."""
    staging_df, city_zips_df = read_tables(
        spark, data_dir, "raw_orders", "city_zip_mapping"
    )
    return spellings.suggest_fixes(staging_df, city_zips_df)


def propose_city_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose patterns for unmatched misspellings, with the number of rows each would fix."""
    return spellings.propose_rules(*read_tables(spark, data_dir, *_INPUT_TABLES))


def cluster_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster staged spellings into connected components linked by single typos."""
    return spellings.cluster_spellings(read_table(spark, data_dir, "raw_orders"))
