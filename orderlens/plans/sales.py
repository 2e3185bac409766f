"""Sales reports over the production table.

Null labels form their own group, so every breakdown adds up to the total. Window functions run
only over aggregates (one row per category, status, method or month), never over order rows.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    lag,
    lead,
    lit,
    when,
)

from orderlens.functions.dates import month_from_number, month_number, month_start
from orderlens.functions.labels import is_one_of, payment_channel
from orderlens.functions.measures import (
    average_order_value,
    customer_count,
    money_total,
    order_count,
    revenue,
    total,
)
from orderlens.functions.numbers import ratio
from orderlens.functions.text import all_not_null, fold_case
from orderlens.operators.grouping import aggregate_by_text, fill_gaps, sum_by_text
from orderlens.operators.quantiles import build_cumulative_histogram, quantile_columns
from orderlens.plans.cities import build_city_lookup, with_known_city


def order_month() -> Column:
    """Return the first day of the order's month, aliased as ``order_month``."""
    return month_start("order_date").alias("order_month")


def compute_kpis(orders: DataFrame) -> DataFrame:
    """Return one row with revenue, order count, average order value and customer count."""
    totals = orders.agg(revenue(), order_count(), customer_count())
    return totals.select("revenue", "orders", average_order_value(), "customers")


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Return revenue for each month with orders. Undated orders are grouped under a null month."""
    return orders.groupBy(order_month()).agg(revenue())


def compare_monthly_revenue(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare monthly row counts and revenue between two versions of the orders table."""
    combined = before.select(
        "order_date", "total_price", lit(False).alias("is_after")
    ).union(after.select("order_date", "total_price", lit(True)))
    is_after = col("is_after")
    amount = col("total_price")
    monthly = combined.groupBy(order_month()).agg(
        count_if(~is_after).alias("rows_before"),
        count_if(is_after).alias("rows_after"),
        money_total(when(~is_after, amount)).alias("revenue_before"),
        money_total(when(is_after, amount)).alias("revenue_after"),
    )
    return monthly.withColumn(
        "revenue_change", col("revenue_after") - col("revenue_before")
    )


def find_revenue_peaks(orders: DataFrame) -> DataFrame:
    """Return monthly revenue and month-over-month change, flagging months above both neighbours."""
    month = month_number("order_date").alias("month")
    monthly = fill_gaps(
        orders.filter(all_not_null("order_date")).groupBy(month).agg(revenue()), "month"
    )
    amount = col("revenue")
    month_window = Window.orderBy("month")
    prev_amount = lag(amount).over(month_window)
    next_amount = lead(amount).over(month_window)
    return monthly.select(
        month_from_number("month").alias("order_month"),
        amount,
        (amount - prev_amount).alias("revenue_change"),
        ((amount > prev_amount) & (amount > next_amount))
        .eqNullSafe(True)
        .alias("is_peak"),
    )


def compute_revenue_by_category(orders: DataFrame) -> DataFrame:
    """Rank product categories by revenue."""
    rank = F.rank().over(Window.orderBy(desc("revenue")))
    return sum_by_text(orders, "product_category", revenue()).withColumn(
        "revenue_rank", rank
    )


def compute_category_concentration(orders: DataFrame) -> DataFrame:
    """Return each category's revenue share and its cumulative share by descending revenue."""
    revenue_window = Window.orderBy(
        desc("revenue"), fold_case("product_category").asc_nulls_last()
    )
    running_total = F.sum("revenue").over(revenue_window)
    grand_total = F.sum("revenue").over(Window.partitionBy())
    return sum_by_text(orders, "product_category", revenue()).withColumns(
        {
            "revenue_share": ratio("revenue", grand_total),
            "cumulative_share": ratio(running_total, grand_total),
        }
    )


def compute_refunds_by_category(orders: DataFrame) -> DataFrame:
    """Split each category's net revenue and units into gross sales and refunds."""
    amount = col("total_price")
    units = col("quantity").cast("bigint")
    zero = lit(0)
    category_totals = sum_by_text(
        orders,
        "product_category",
        money_total(greatest(amount, zero)).alias("gross_revenue"),
        money_total(greatest(-amount, zero)).alias("refunds"),
        total(greatest(units, zero)).alias("units_sold"),
        total(greatest(-units, zero)).alias("units_refunded"),
    )
    return category_totals.withColumn("refund_rate", ratio("refunds", "gross_revenue"))


def status_distribution(orders: DataFrame) -> DataFrame:
    """Return the count and share of orders in each status."""
    return _with_order_share(aggregate_by_text(orders, "order_status", order_count()))


def summarize_payment_methods(orders: DataFrame) -> DataFrame:
    """Return the order count, revenue and share of orders per payment method."""
    return _with_order_share(
        aggregate_by_text(orders, "payment_method", order_count(), revenue())
    )


def summarize_payment_channels(orders: DataFrame) -> DataFrame:
    """Return the count and share of orders per payment channel (digital, cash or unknown)."""
    channel = payment_channel("payment_method").alias("channel")
    return _with_order_share(orders.groupBy(channel).agg(order_count()))


def compute_fulfilment_rate(orders: DataFrame) -> DataFrame:
    """Return one row with the order count and the count and share of orders with a delivered row."""
    return (
        orders.filter(all_not_null("order_id"))
        .groupBy(fold_case("order_id"))
        .agg(bool_or(is_one_of("order_status", ["Delivered"])).alias("delivered"))
        .agg(
            count("*").alias("orders"), count_if("delivered").alias("delivered_orders")
        )
        .withColumn("fulfilment_rate", ratio("delivered_orders", "orders"))
    )


def discount_code_usage(orders: DataFrame) -> DataFrame:
    """Return orders, customers, revenue and average order value per discount code, including null."""
    code_totals = aggregate_by_text(
        orders, "discount_code", order_count(), customer_count(), revenue()
    )
    return code_totals.select("*", average_order_value())


def compute_revenue_by_city(orders: DataFrame, city_zips: DataFrame) -> DataFrame:
    """Return revenue, orders and customers per known city, including cities without orders.

    All other orders are grouped under a null city.
    """
    return (
        with_known_city(orders, city_zips)
        .unionByName(build_city_lookup(city_zips), allowMissingColumns=True)
        .groupBy(col("known_city").alias("city"))
        .agg(revenue(), order_count(), customer_count())
    )


def compute_shipping_delays(orders: DataFrame) -> DataFrame:
    """Return the mean, exact median, p90 and maximum days to ship per month and category."""
    group_keys = ["order_month", "product_category"]
    delays = orders.filter(col("ship_date") >= col("order_date")).select(
        order_month(),
        fold_case("product_category").alias("product_category"),
        datediff("ship_date", "order_date").alias("days"),
    )
    frequency = col("value_rows")
    return (
        build_cumulative_histogram(delays, group_keys, "days")
        .groupBy(*group_keys)
        .agg(
            F.sum(frequency).alias("row_count"),
            ratio(F.sum(frequency * col("days")), F.sum(frequency)).alias("mean_days"),
            *quantile_columns(
                "days", {"median_days": Fraction(1, 2), "p90_days": Fraction(9, 10)}
            ),
            F.max("days").alias("max_days"),
        )
    )


def _with_order_share(group_totals: DataFrame) -> DataFrame:
    grand_total = F.sum("orders").over(Window.partitionBy())
    return group_totals.withColumn("order_share", ratio("orders", grand_total))
