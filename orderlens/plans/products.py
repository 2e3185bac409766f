"""Product master data and product sales reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    isnotnull,
    lit,
    struct,
    when,
)

from orderlens.functions.measures import money_total, revenue, row_count, total
from orderlens.functions.text import all_not_null, fold_case
from orderlens.operators.grouping import melt
from orderlens.operators.ranking import top_n_per_key, top_n_rows
from orderlens.plans.cleaning import clean_columns
from orderlens.plans.sales import order_month
from orderlens.schemas import PRODUCT_COLUMNS


def build_product_master(staged: DataFrame) -> DataFrame:
    """Return one row per staged product with its most frequent category and name."""
    return get_most_frequent_attributes(clean_columns(staged, PRODUCT_COLUMNS)).drop(
        "product_key"
    )


def get_most_frequent_attributes(df: DataFrame) -> DataFrame:
    """Return each product's most frequent category and name, with distinct counts of both."""
    variants = (
        df.filter(all_not_null("product_id")).groupBy(*PRODUCT_COLUMNS).agg(row_count())
    )
    value_counts = (
        melt(
            variants,
            ["product_category", "product_name"],
            keep=["product_id", "row_count"],
        )
        .withColumns(
            {"product_key": fold_case("product_id"), "folded": fold_case("value")}
        )
        .groupBy("product_key", "column_name", "folded")
        .agg(
            F.min("product_id").alias("product_id"),
            F.min("value").alias("spelling"),
            F.sum("row_count").alias("votes"),
        )
    )

    def candidate(column: str) -> Column:
        is_eligible = (col("column_name") == column) & isnotnull("spelling")
        return when(is_eligible, struct(-col("votes"), "folded", "spelling"))

    return value_counts.groupBy("product_key").agg(
        F.min("product_id").alias("product_id"),
        F.min(candidate("product_category"))["spelling"].alias("product_category"),
        F.min(candidate("product_name"))["spelling"].alias("product_name"),
        F.sum(when(col("column_name") == "product_name", col("votes"))).alias(
            "row_count"
        ),
        count(candidate("product_category")).alias("category_count"),
        count(candidate("product_name")).alias("name_count"),
    )


def get_product_rows(orders: DataFrame, product_name: str) -> DataFrame:
    """Return one product's quantities and prices, for checking that refunds kept their sign."""
    return orders.filter(
        fold_case("product_name") == fold_case(lit(product_name))
    ).select("id", "product_name", "unit_price", "quantity", "total_price")


def get_top_products(orders: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` products by revenue, with their net units."""
    products = (
        orders.groupBy("product_id", "product_name")
        .agg(F.sum("quantity").alias("units"), revenue())
        .groupBy(fold_case("product_id").alias("product_key"))
        .agg(
            F.min("product_id").alias("product_id"),
            F.min("product_name").alias("product_name"),
            total("units").alias("units"),
            money_total("revenue").alias("revenue"),
        )
    )
    top_products = top_n_rows(
        products, [desc("revenue"), asc_nulls_last("product_key")], n
    )
    return top_products.select(
        "place", "product_id", "product_name", "units", "revenue"
    )


def get_top_products_by_category(orders: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` products by revenue for each month and category."""
    group_keys = ["order_month", "product_category"]
    products = (
        orders.filter(all_not_null("order_date", "product_id"))
        .groupBy(
            order_month(),
            *[fold_case(c).alias(c) for c in ("product_category", "product_id")]
        )
        .agg(revenue())
    )
    top_products = top_n_per_key(
        products, group_keys, [desc("revenue"), "product_id"], n
    )
    return top_products.select(*group_keys, "place", "product_id", "revenue")
