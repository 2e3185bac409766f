"""Standardisation of payment methods, order statuses and discount codes."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    trim,
    try_element_at,
    upper,
    when,
)

from orderlens.functions.text import ColumnOrName, blank_to_null, fold_case, is_missing

# Canonical payment methods mapped to the aliases found in exports.
PAYMENT_METHODS = {
    "Apple Pay": ("applepay",),
    "Bank Transfer": ("banktransfer",),
    "Cash on Delivery": ("cashondelivery", "cod"),
    "Credit Card": ("creditcard", "cc"),
    "Debit Card": ("debitcard",),
    "Google Pay": ("googlepay",),
    "Mobile Money": ("mobilemoney", "momo"),
    "PayPal": ("pay pal",),
}
CASH_METHODS = ("Cash on Delivery",)

# Canonical order statuses mapped to the aliases found in exports.
ORDER_STATUSES = {
    "Delivered": ("delivred",),
    "In Transit": (),
    "Cancelled": (),
    "Shipped": (),
    "Returned": (),
    "Pending": (),
}

# Placeholders that exports contain when no discount code was used.
NULL_CODE_PLACEHOLDERS = ("NA", "NONE", "NULL")


def is_one_of(text: ColumnOrName, values: Iterable[str]) -> Column:
    """Check whether the text is in ``values``, ignoring case and trailing spaces."""
    return fold_case(text).isin([value.lower().rstrip(" ") for value in values])


def standardise(
    text: ColumnOrName, aliases_by_name: Mapping[str, Sequence[str]]
) -> Column:
    """Map known aliases to their canonical name, leaving other values unchanged."""
    canonical_by_alias = {
        alias.lower(): name
        for name, aliases in aliases_by_name.items()
        for alias in (name, *aliases)
    }
    lookup = from_json(lit(json.dumps(canonical_by_alias)), "map<string,string>")
    return coalesce(try_element_at(lookup, fold_case(text)), text)


def standardise_code(text: ColumnOrName) -> Column:
    """Uppercase a discount code, returning null for blanks and null placeholders."""
    return when(
        ~is_missing(text) & ~is_one_of(text, NULL_CODE_PLACEHOLDERS), upper(text)
    )


def clean_payment_method(text: ColumnOrName) -> Column:
    """Return the canonical payment method, or the trimmed text if it is unrecognised."""
    return standardise(blank_to_null(text), PAYMENT_METHODS)


def clean_order_status(text: ColumnOrName) -> Column:
    """Return the canonical order status, or the trimmed text if it is unrecognised."""
    return standardise(blank_to_null(text), ORDER_STATUSES)


def clean_discount_code(text: ColumnOrName) -> Column:
    """Trim and uppercase a discount code, returning null if no code was used."""
    return standardise_code(trim(text))


def payment_channel(method: ColumnOrName) -> Column:
    """Classify a canonical payment method as ``cash`` or ``digital``; others are ``unknown``."""
    return (
        when(is_one_of(method, CASH_METHODS), "cash")
        .when(is_one_of(method, PAYMENT_METHODS), "digital")
        .otherwise("unknown")
    )
