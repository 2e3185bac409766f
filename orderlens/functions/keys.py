"""Join and deduplication keys for orders."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, when

from orderlens.functions.text import is_missing, normalise
from orderlens.schemas import KEY_COLUMNS, ORDER_COLUMNS

MATCH_KEY = ("order_key", "customer_key")


def match_key() -> dict[str, Column]:
    """Return the ``MATCH_KEY`` columns: both ids lowercased and trimmed, or null if blank."""
    return {key: normalise(column) for key, column in zip(MATCH_KEY, KEY_COLUMNS)}


def is_missing_key() -> Column:
    """Check whether the order id or the customer id is null or blank."""
    return is_missing("order_id") | is_missing("customer_id")


def missing_key_flag() -> Column:
    """Return a label naming the first missing key column, or null if both are present."""
    return coalesce(
        *[when(is_missing(name), f"missing {name}") for name in KEY_COLUMNS]
    )


def order_dedup_key(columns: Sequence[str] = ORDER_COLUMNS) -> Column:
    """Return the deduplication key, an array shared by all staged versions of an order.

    The key contains the two normalised ids. Rows missing either id cannot be matched to an order,
    so they are keyed on all columns and only exact duplicates match. ``columns`` lists the 15
    order columns in schema order.
    """
    order_key = normalise(columns[0])
    customer_key = normalise(columns[1])
    has_key = order_key.isNotNull() & customer_key.isNotNull()
    return when(has_key, array(order_key, customer_key)).otherwise(array(*columns))
