"""Aggregate metrics for the sales dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    struct,
    substring_index,
    when,
)

from orderlens.functions.measures import average_order_value, money_total, total
from orderlens.functions.text import fold_case
from orderlens.operators.slices import aggregate_grouping_sets, get_grouping_mask
from orderlens.plans.sales import order_month
from orderlens.schemas import REVENUE_TYPE

# Dashboard filters: maps each panel to the dimension column it groups by.
TEXT_PANELS = {
    "category": "product_category",
    "status": "order_status",
    "payment": "payment_method",
}
PANELS = {"month": "order_month", **TEXT_PANELS}
DIMENSIONS = tuple(PANELS.values())
_DISTINCT_COUNT_COLUMNS = ("orders", "customers")


def sales_slices(orders: DataFrame) -> DataFrame:
    """Build a cube of revenue, order and customer counts over the four dashboard dimensions."""
    masks = range(2 ** len(DIMENSIONS))
    slices = aggregate_grouping_sets(
        _select_facts(orders), DIMENSIONS, masks, ["revenue"], _DISTINCT_COUNT_COLUMNS
    )
    return slices.withColumn("revenue", col("revenue").cast(REVENUE_TYPE))


def dashboard_figures(orders: DataFrame) -> DataFrame:
    """Return metrics for the KPI cards and the four breakdowns, one row per panel and label."""
    masks = {
        panel: get_grouping_mask(DIMENSIONS, column) for panel, column in PANELS.items()
    }
    masks["kpi"] = get_grouping_mask(DIMENSIONS)
    panel = coalesce(
        *[when(col("rolled_up") == mask, name) for name, mask in masks.items()]
    )
    month = substring_index(col("order_month").cast("string"), "-", 2)
    label_key = coalesce(month, *TEXT_PANELS.values(), when(panel == "kpi", "all"))
    counts = aggregate_grouping_sets(
        _select_facts(orders),
        DIMENSIONS,
        list(masks.values()),
        [],
        _DISTINCT_COUNT_COLUMNS,
    )
    counts = counts.select(
        panel.alias("panel"), label_key.alias("folded"), *_DISTINCT_COUNT_COLUMNS
    )
    labels = {"kpi": lit("all"), "month": month, **TEXT_PANELS}
    labels_by_panel = map_from_arrays(lit(list(labels)), array(*labels.values()))
    revenue_totals = (
        orders.groupBy(order_month(), *TEXT_PANELS.values())
        .agg(F.sum("total_price").alias("revenue"))
        .select(explode(labels_by_panel).alias("panel", "spelling"), "revenue")
        .withColumn("folded", fold_case("spelling"))
    )
    default_kpi_row = orders.sparkSession.sql("SELECT 'kpi' AS panel, 'all' AS folded")
    return (
        counts.unionByName(revenue_totals, allowMissingColumns=True)
        .unionByName(default_kpi_row, allowMissingColumns=True)
        .groupBy("panel", "folded")
        .agg(
            coalesce(F.min("spelling"), "folded").alias("label"),
            money_total("revenue").alias("revenue"),
            total("orders").alias("orders"),
            total("customers").alias("customers"),
        )
        .select(
            "panel", "label", "revenue", "orders", "customers", average_order_value()
        )
    )


def with_previous_revenue(metrics: DataFrame, previous_metrics: DataFrame) -> DataFrame:
    """Add ``previous_revenue`` for the same panel and label, or null for a new label."""
    join_key = struct("panel", fold_case("label").alias("label")).alias("_key")
    previous_revenue = previous_metrics.select(
        join_key, col("revenue").alias("previous_revenue")
    )
    return (
        metrics.select("*", join_key)
        .join(previous_revenue, "_key", "left")
        .drop("_key")
    )


def _select_facts(orders: DataFrame) -> DataFrame:
    return orders.select(
        order_month(),
        *[fold_case(column).alias(column) for column in TEXT_PANELS.values()],
        col("total_price").alias("revenue"),
        fold_case("order_id").alias("orders"),
        fold_case("customer_id").alias("customers"),
    )
