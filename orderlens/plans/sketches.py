"""Approximate aggregates from fixed-size sketches, using one scan and no shuffle of raw values.

Each input task builds one sketch per group, and a large table has hundreds of thousands of tasks.
Sketches are therefore merged in two stages, by bucket and then by group, to keep the final merge
small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
    struct,
    trunc,
    when,
    xxhash64,
)

from orderlens.functions.text import all_not_null, fold_case
from orderlens.operators.grouping import melt
from orderlens.plans.sales import order_month
from orderlens.schemas import PRICE_TYPE, PRICE_COLUMNS

MERGE_BUCKETS = 256

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14

# A KLL sketch of this size has a rank error below 0.1%, at 99% confidence.
QUANTILE_SKETCH_SIZE = 4_000

# A frequent-items sketch overcounts by at most this factor * row count / ``max_items_tracked``.
_OVERCOUNT_FACTOR = 3.5


def estimate_column_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the number of distinct values in each string column."""
    return (
        _group_by_bucket(
            df.select(*[_hash_for_sketch(name).alias(name) for name in columns])
        )
        .agg(*map(_distinct_sketch, columns))
        .agg(*[_distinct_estimate(name).alias(name) for name in columns])
        .unpivot([], list(columns), "column_name", "approx_distinct")
    )


def build_monthly_id_sketches(orders: DataFrame) -> DataFrame:
    """Build monthly HyperLogLog sketches of order ids and customer ids, a few kilobytes each."""
    id_hashes = {
        "order_ids": _hash_for_sketch("order_id"),
        "customer_ids": _hash_for_sketch("customer_id"),
    }
    hashed = (
        orders.filter(all_not_null("order_date"))
        .withColumns(id_hashes)
        .select(order_month(), *id_hashes)
    )
    return (
        _group_by_bucket(hashed, "order_month")
        .agg(*map(_distinct_sketch, id_hashes))
        .groupBy("order_month")
        .agg(*[hll_union_agg(name).alias(name) for name in id_hashes])
    )


def estimate_active_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per month, per year and overall from monthly sketches."""
    period_starts = {
        "month": col("order_month"),
        "year": trunc("order_month", "year"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            _distinct_estimate("order_ids").alias("approx_orders"),
            _distinct_estimate("customer_ids").alias("approx_customers"),
        )
    )


def estimate_price_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate quantiles of both price columns per category. Each estimate is an observed price."""
    group_keys = ["product_category", "column_name"]
    cents = (col("value") * 100).cast("bigint")
    quantiles = [
        struct(
            lit(percentile).alias("quantile_pct"),
            kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100)).alias(
                "cents"
            ),
        )
        for percentile in percentiles
    ]
    price = (col("cents").cast("decimal(12,0)") / 100).cast(PRICE_TYPE)
    normalised = orders.withColumn("product_category", fold_case("product_category"))
    prices = melt(normalised, PRICE_COLUMNS, keep=["product_category"]).filter(
        all_not_null("value")
    )
    return (
        _group_by_bucket(prices.withColumn("value", cents), *group_keys)
        .agg(kll_sketch_agg_bigint("value", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy(*group_keys)
        .agg(kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .select("*", inline(array(*quantiles)))
        .select(
            *group_keys,
            "quantile_pct",
            kll_sketch_get_n_bigint("sketch").alias("value_count"),
            price.alias("price"),
        )
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.002
) -> DataFrame:
    """Estimate counts for values that make up at least ``min_support`` of a column's non-null rows.

    The sketch never undercounts, so there are no false negatives. It overcounts by less than
    ``min_support / 2``, so no value rarer than that is reported.
    """
    top_k = int(2 / min_support)
    max_items_tracked = int(_OVERCOUNT_FACTOR * top_k)
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("value"), lit(max_items_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    values = (
        melt(df, columns)
        .filter(all_not_null("value"))
        .withColumn("value", fold_case("value"))
    )
    return (
        _group_by_bucket(values, "column_name")
        .agg(partial_sketch.alias("sketch"), count("*").alias("filled"))
        .groupBy("column_name")
        .agg(merged_sketch.alias("sketch"), F.sum("filled").alias("filled"))
        .select(
            "column_name",
            "filled",
            inline(top_items).alias("frequent_value", "approx_count"),
        )
        .filter(col("approx_count") / col("filled") >= min_support)
        .drop("filled")
    )


def _group_by_bucket(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` and a bucket of input partitions for the first merge stage.

    ``df`` should hold precomputed inputs, as sketches evaluate expressions in interpreted mode.
    """
    bucket = pmod(spark_partition_id(), MERGE_BUCKETS)
    return df.withColumn("lane", bucket).groupBy(*keys, "lane")


def _hash_for_sketch(column: str) -> Column:
    """Hash non-null values so that empty strings, which an HLL sketch would skip, are counted."""
    return when(isnotnull(column), xxhash64(fold_case(column)))


def _distinct_sketch(column: str) -> Column:
    return hll_sketch_agg(column, DISTINCT_PRECISION).alias(column)


def _distinct_estimate(sketch_column: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_column))
