"""Manually maintained lookup tables as DataFrames."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, from_json, lit
from pyspark.sql.types import StructType

from orderlens.schemas import CITY_RULES_SCHEMA, CITY_ZIPS_SCHEMA, require_schema
from orderlens.sources.datasets import read_table
from orderlens.sources.folders import Folder

# Default for shops without their own mapping: one central postal code for each of 33 cities.
EUROPEAN_CITY_ZIPS = {
    "Amsterdam": "1011",
    "Antwerp": "2000",
    "Barcelona": "08001",
    "Bergen": "5003",
    "Berlin": "10115",
    "Birmingham": "B1",
    "Brussels": "1000",
    "Copenhagen": "1050",
    "Dublin": "D01",
    "Geneva": "1201",
    "Glasgow": "G1",
    "Gothenburg": "41101",
    "Hamburg": "20095",
    "Leeds": "LS1",
    "Lisbon": "1100",
    "London": "EC1A",
    "Lyon": "69001",
    "Madrid": "28001",
    "Manchester": "M1",
    "Marseille": "13001",
    "Milan": "20121",
    "Munich": "80331",
    "Naples": "80100",
    "Oslo": "0150",
    "Paris": "75001",
    "Porto": "4000",
    "Rome": "00100",
    "Rotterdam": "3011",
    "Salzburg": "5020",
    "Stockholm": "11129",
    "Valencia": "46001",
    "Vienna": "1010",
    "Zurich": "8001",
}


def create_city_zip_table(
    spark: SparkSession, zip_by_city: Mapping[str, str] = EUROPEAN_CITY_ZIPS
) -> DataFrame:
    """Create a ``city``, ``zip_code`` lookup table. Codes are strings to preserve leading zeros."""
    zip_map = from_json(lit(json.dumps(dict(zip_by_city))), "map<string,string>")
    return spark.range(0, 1, numPartitions=1).select(
        explode(zip_map).alias("city", "zip_code")
    )


def read_lookups(spark: SparkSession, lookup_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read ``city_rules`` and ``city_zip_mapping``, each from a CSV with a header or Parquet.

    A rule with an empty ``range_from`` has no lower bound.
    """
    rules_df = _read_lookup(spark, lookup_dir, "city_rules", CITY_RULES_SCHEMA).fillna(
        "", "range_from"
    )
    return rules_df, _read_lookup(
        spark, lookup_dir, "city_zip_mapping", CITY_ZIPS_SCHEMA
    )


def _read_lookup(
    spark: SparkSession, lookup_dir: str, name: str, schema: StructType
) -> DataFrame:
    if f"{name}.csv" in Folder(spark, lookup_dir).names(name):
        reader = spark.read.options(
            header=True, enforceSchema=False, mode="FAILFAST", escape='"'
        )
        return reader.csv(f"{lookup_dir}/{name}.csv", schema)
    df = read_table(spark, lookup_dir, name)
    require_schema(df, schema, name)
    return df
