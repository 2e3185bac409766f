"""Order change history across loads, which deduplication would otherwise discard."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    isnull,
    lead,
    row_number,
    struct,
    when,
    xxhash64,
)

from orderlens.functions.dates import month_start, parse_date
from orderlens.functions.keys import is_missing_key
from orderlens.functions.labels import clean_order_status
from orderlens.functions.measures import total
from orderlens.functions.numbers import parse_money
from orderlens.functions.text import all_not_null, normalise
from orderlens.operators.quantiles import build_cumulative_histogram, quantile_columns
from orderlens.operators.ranking import first_row_per_key
from orderlens.plans.cleaning import latest_versions
from orderlens.schemas import KEY_COLUMNS


def build_status_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of order statuses, with ``valid_from`` and ``valid_to``.

    Rows are first deduplicated per order and load to limit skew: even a placeholder id shared by
    a third of all rows contributes only one row per load to the window.
    """
    statuses = staged.select(
        *[normalise(name).alias(name) for name in KEY_COLUMNS],
        clean_order_status("order_status").alias("order_status"),
        "loaded_at",
    ).filter(all_not_null(*KEY_COLUMNS, "order_status"))
    status_per_load = first_row_per_key(
        statuses, [*KEY_COLUMNS, "loaded_at"], ["order_status"]
    )
    order_window = Window.partitionBy("key_hash", *KEY_COLUMNS).orderBy("loaded_at")
    return (
        status_per_load.withColumn("key_hash", xxhash64(*KEY_COLUMNS))
        .withColumn("previous", F.lag("order_status").over(order_window))
        .filter(~col("order_status").eqNullSafe(col("previous")))
        .select(
            *KEY_COLUMNS,
            row_number().over(order_window).alias("spell_no"),
            "order_status",
            col("loaded_at").alias("valid_from"),
            lead("loaded_at").over(order_window).alias("valid_to"),
        )
    )


def compute_arrival_lags(staged: DataFrame, late_after_days: int = 14) -> DataFrame:
    """Summarise the lag in days from order date to final change, per order month.

    An order's final change is the last load that changed its month or total, and it is counted in
    its month as of that load. Two cases have no meaningful lag and are counted separately: orders
    dated after that load (e.g. a wrong year), and orders dated before the first staging load,
    which are corrections to historical orders. Orders missing either id, a load time or a
    parseable final date are excluded.
    """
    valid_rows = staged.filter(all_not_null("loaded_at") & ~is_missing_key())
    versions = latest_versions(valid_rows, within=["loaded_at"]).select(
        *[normalise(name).alias(name) for name in KEY_COLUMNS],
        parse_date("order_date").alias("order_date"),
        parse_money("total_price").alias("total_price"),
        "loaded_at",
    )
    tracked_values = struct(month_start("order_date"), "total_price")
    order_window = Window.partitionBy(*KEY_COLUMNS).orderBy("loaded_at")
    final_changes = (
        versions.withColumn(
            "changed",
            ~tracked_values.eqNullSafe(F.lag(tracked_values).over(order_window)),
        )
        .filter("changed")
        .withColumn("next_change", lead("loaded_at").over(order_window))
        .filter(isnull("next_change") & all_not_null("order_date"))
    )
    first_load_date = staged.agg(F.min("loaded_at").cast("date")).scalar()
    lag = datediff(col("loaded_at").cast("date"), "order_date")
    days = col("days")
    exclusion_reason = when(lag < 0, "future").when(
        col("order_date") < first_load_date, "earlier"
    )
    lags = final_changes.select(
        month_start("order_date").alias("order_month"),
        exclusion_reason.alias("kind"),
        lag.alias("days"),
    )

    def count_orders_where(condition: Column) -> Column:
        return total(when(condition, col("value_rows")))

    quantiles = {"median_days": Fraction(1, 2), "p99_days": Fraction(99, 100)}
    return (
        build_cumulative_histogram(lags, ["order_month", "kind"], "days")
        .withColumn("days", when(isnull("kind"), days))
        .groupBy("order_month")
        .agg(
            count_orders_where(all_not_null("days")).alias("orders"),
            count_orders_where(days > late_after_days).alias("late_orders"),
            *quantile_columns("days", quantiles),
            F.max("days").alias("max_days"),
            count_orders_where(col("kind") == "future").alias("dated_after_load"),
            count_orders_where(col("kind") == "earlier").alias("dated_before_staging"),
        )
    )
