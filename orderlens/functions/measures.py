"""Shared sales measures that keep all reports consistent.

All order statuses are included, refunds reduce revenue, and ids are compared ignoring case and
trailing spaces. Spark computes distinct counts by first grouping on the id itself, so neither a
skewed group nor a hot id is concentrated in a single task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from orderlens.functions.numbers import ratio
from orderlens.functions.text import ColumnOrName, fold_case
from orderlens.schemas import REVENUE_TYPE


def total(values: ColumnOrName) -> Column:
    """Sum the values, returning zero for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))


def money_total(amounts: ColumnOrName) -> Column:
    """Return the exact sum of the amounts as ``decimal(20,2)``."""
    return total(amounts).cast(REVENUE_TYPE)


def revenue() -> Column:
    """Sum ``total_price`` as ``revenue``."""
    return money_total("total_price").alias("revenue")


def order_count() -> Column:
    """Count distinct order ids as ``orders``."""
    return count_distinct(fold_case("order_id")).alias("orders")


def customer_count() -> Column:
    """Count distinct customer ids as ``customers``."""
    return count_distinct(fold_case("customer_id")).alias("customers")


def row_count() -> Column:
    """Count all rows, including duplicates, as ``row_count``."""
    return count("*").alias("row_count")


def average_order_value() -> Column:
    """Compute ``aov`` as the ``revenue`` column divided by ``orders``, not the mean row price."""
    return ratio("revenue", "orders").alias("aov")
