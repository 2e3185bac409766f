"""Star schema for BI tools: fact and dimension tables built from the production table.

A dimension key is the lowercased id without trailing spaces, or the date for the date dimension.
These natural keys are stable across refreshes, and the fact table derives them without a join.
A null id or date yields a null key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    make_date,
    month,
    quarter,
    sequence,
    weekday,
)

from orderlens.functions.dates import month_start
from orderlens.functions.labels import payment_channel
from orderlens.functions.text import all_not_null, fold_case
from orderlens.operators.grouping import distinct_spellings
from orderlens.plans.cities import build_city_lookup, build_zip_lookup
from orderlens.plans.products import get_most_frequent_attributes
from orderlens.schemas import DATE_COLUMNS, PRODUCT_COLUMNS


def build_order_facts(orders: DataFrame) -> DataFrame:
    """Return one fact per production row, with its dimension keys, attributes and measures.

    The fact keeps the category at the time of sale, so breakdowns match the reports even when a
    product was sold under several categories.
    """
    return orders.select(
        "id",
        "order_id",
        col("order_date").alias("order_date_key"),
        col("ship_date").alias("ship_date_key"),
        fold_case("customer_id").alias("customer_key"),
        fold_case("product_id").alias("product_key"),
        fold_case("city").alias("city_key"),
        "product_category",
        "order_status",
        "payment_method",
        payment_channel("payment_method").alias("payment_channel"),
        "discount_code",
        "quantity",
        "unit_price",
        "total_price",
    )


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per day, covering whole years from the first order or shipment to the last."""
    min_date = F.min(least(*DATE_COLUMNS))
    max_date = F.max(greatest(*DATE_COLUMNS))
    year, day = col("year"), col("date_key")
    year_start = make_date(year, lit(1), lit(1))
    year_end = make_date(year, lit(12), lit(31))
    return (
        orders.agg(sequence(F.year(min_date), F.year(max_date)).alias("years"))
        .select(explode("years").alias("year"))
        .withColumn("offset", explode(sequence(lit(0), datediff(year_end, year_start))))
        .withColumn("date_key", date_add(year_start, "offset"))
        .select(
            day,
            year,
            quarter(day).alias("quarter"),
            month(day).alias("month"),
            month_start(day).alias("month_start"),
            (weekday(day) + 1).alias("iso_weekday"),
            (weekday(day) >= 5).alias("is_weekend"),
        )
    )


def build_customer_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per customer with their first and last order dates."""
    customer_orders = orders.filter(all_not_null("customer_id"))
    return customer_orders.groupBy(fold_case("customer_id").alias("customer_key")).agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def build_product_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per product with its most frequent category and name."""
    return get_most_frequent_attributes(orders).select("product_key", *PRODUCT_COLUMNS)


def build_city_dimension(orders: DataFrame, city_zips: DataFrame) -> DataFrame:
    """Return one row per city in the orders or the lookup table, with the lookup's zip code."""
    order_cities = distinct_spellings(orders.filter(all_not_null("city")), ["city"])
    known_cities = build_city_lookup(city_zips).join(
        build_zip_lookup(city_zips), "city_key", "left"
    )
    return (
        order_cities.withColumn("city_key", fold_case("city"))
        .join(known_cities, "city_key", "full")
        .select(
            "city_key",
            coalesce("known_city", "city").alias("city"),
            "zip_code",
            isnotnull("known_city").alias("is_known"),
        )
    )
