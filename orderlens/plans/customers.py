"""Customer activity metrics and identity resolution.

A guest account can hold a large share of all orders. To limit skew, windows partitioned by
customer run on distinct days or months, so the date range bounds the partition size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    struct,
    unix_date,
    when,
    xxhash64,
)

from orderlens.functions.dates import month_from_number, month_number
from orderlens.functions.measures import (
    average_order_value,
    money_total,
    order_count,
    revenue,
    total,
)
from orderlens.functions.numbers import ratio
from orderlens.functions.text import all_not_null, fold_case, normalise
from orderlens.operators.components import connected_components
from orderlens.operators.grouping import fill_gaps
from orderlens.operators.joins import join_lookup
from orderlens.plans.sales import order_month
from orderlens.schemas import KEY_COLUMNS, REVENUE_TYPE
from orderlens.sources.scratch import materialize_to_parquet


def compute_customer_totals(orders: DataFrame) -> DataFrame:
    """Return each customer's order count, revenue, and first and last order dates."""
    return (
        orders.filter(all_not_null("customer_id"))
        .groupBy(_normalized_customer_id())
        .agg(
            order_count(),
            revenue(),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def compute_customer_activity(orders: DataFrame) -> DataFrame:
    """Return customer totals with the number of active days and the longest gap between orders."""
    activity_stats = (
        _get_active_days(orders)
        .groupBy("customer_id")
        .agg(
            count("*").alias("active_days"),
            F.max(col("next_day") - col("day")).alias("longest_gap_days"),
        )
    )
    return (
        compute_customer_totals(orders)
        .join(activity_stats, "customer_id", "left")
        .fillna(0, "active_days")
    )


def compute_order_trend(orders: DataFrame) -> DataFrame:
    """Return monthly order, customer and new customer counts, and average order value."""
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    customer_months = (
        orders.filter(all_not_null("customer_id"))
        .select(_normalized_customer_id(), order_month())
        .distinct()
        .withColumn("is_new", col("order_month") == first_month)
    )
    return (
        orders.groupBy(order_month())
        .agg(order_count(), revenue())
        .unionByName(customer_months, allowMissingColumns=True)
        .groupBy("order_month")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
            count("customer_id").alias("customers"),
            count_if("is_new").alias("new_customers"),
        )
        .select(
            "order_month", "orders", "customers", "new_customers", average_order_value()
        )
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Return monthly retention and revenue for cohorts defined by first order month."""
    month, cohort = col("month"), col("cohort")
    cohort_size = F.max("customers").over(Window.partitionBy(cohort))
    return (
        orders.filter(all_not_null("customer_id", "order_date"))
        .groupBy(_normalized_customer_id(), month_number("order_date").alias("month"))
        .agg(revenue())
        .withColumn("cohort", F.min(month).over(Window.partitionBy("customer_id")))
        .groupBy(cohort, month)
        .agg(count("*").alias("customers"), money_total("revenue").alias("revenue"))
        .select(
            month_from_number(cohort).alias("cohort_month"),
            (month - cohort).alias("months_since"),
            "customers",
            ratio("customers", cohort_size).alias("retention"),
            "revenue",
        )
    )


def compute_rolling_sales(orders: DataFrame, days: int = 30) -> DataFrame:
    """Return daily revenue, with rolling revenue and exact distinct customers over ``days`` days.

    A customer is active from an order until the window expires or they next order. These intervals
    never overlap, so the active customer count is a running sum of +1 and -1 events. This avoids
    exploding each order into one row per day of the window.
    """
    day = col("day")
    start_event = struct(day, lit(1).alias("change"))
    end_event = struct(
        least(day + days, col("next_day")).alias("day"), lit(-1).alias("change")
    )
    customer_deltas = _get_active_days(orders).select(
        inline(array(start_event, end_event))
    )
    daily_revenue = (
        orders.filter(all_not_null("order_date"))
        .groupBy(_order_epoch_day())
        .agg(revenue())
    )
    last_day = F.max(when(isnotnull("revenue"), day)).over(Window.partitionBy())
    daily_totals = (
        daily_revenue.unionByName(customer_deltas, allowMissingColumns=True)
        .groupBy(day)
        .agg(F.max("revenue").alias("revenue"), total("change").alias("change"))
        .withColumn("last_day", last_day)
        .filter(day <= col("last_day"))
        .select(day, coalesce("revenue", lit(0)).alias("revenue"), "change")
    )
    day_window = Window.orderBy(day)
    rolling_revenue = F.sum("revenue").over(day_window.rowsBetween(1 - days, 0))
    return fill_gaps(daily_totals, "day").select(
        date_from_unix_date(day).alias("order_day"),
        "revenue",
        rolling_revenue.cast(REVENUE_TYPE).alias(f"revenue_{days}d"),
        F.sum("change").over(day_window).alias(f"customers_{days}d"),
    )


def find_linked_customers(staged: DataFrame) -> DataFrame:
    """Group customer ids that are linked, directly or transitively, by shared order ids.

    Each customer on an order gets an edge to that order's smallest customer id, which yields the
    same connected components as linking all pairs.
    """
    ids = staged.select(*[normalise(name).alias(name) for name in KEY_COLUMNS])
    ids = materialize_to_parquet(ids.filter(all_not_null("customer_id")).distinct())
    key_pairs = ids.filter(all_not_null("order_id"))
    shared_orders = (
        key_pairs.groupBy(xxhash64("order_id"), "order_id")
        .agg(F.min("customer_id").alias("smallest"), count("*").alias("customers"))
        .filter(col("customers") > 1)
        .select("order_id", "smallest")
    )
    edges = (
        join_lookup(key_pairs, shared_orders, ["order_id"], "inner")
        .drop("order_id")
        .toDF("a", "b")
    )
    members = connected_components(edges).withColumnRenamed("node", "customer_id")
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_size")
    )
    linked_customers = join_lookup(members, groups, ["component"], "inner")
    customers = ids.select("customer_id").distinct()
    return customers.join(linked_customers, "customer_id", "left").select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _normalized_customer_id() -> Column:
    return fold_case("customer_id").alias("customer_id")


def _order_epoch_day() -> Column:
    return unix_date("order_date").alias("day")


def _get_active_days(orders: DataFrame) -> DataFrame:
    """Return one row per customer and order ``day``, with their next order day as ``next_day``."""
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    return (
        orders.filter(all_not_null("customer_id", "order_date"))
        .select(_normalized_customer_id(), _order_epoch_day())
        .distinct()
        .withColumn("next_day", lead("day").over(customer_window))
    )
