"""Parsing of quantities and monetary amounts from strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    regexp_substr,
    translate,
    try_divide,
    when,
)

from orderlens.functions.text import ColumnOrName, as_column, remove_tokens
from orderlens.schemas import PRICE_TYPE

# Formatting characters found in exported amounts, excluding the currency code.
MONEY_SYMBOLS = ("$", ",", "(", ")")

_WHOLE_NUMBER = r"\A *[+-]?\d+ *\z"
_PLAIN_AMOUNT = r"\A *[+-]?(?:\d++\.?\d*|\.\d+) *\z"
_CANONICAL_AMOUNT = r"\A\$?\d{1,8}\.\d\d\z"

_WITH_CENTS = r"(?:\d++|\d{1,3}(?:[.,]\d{3})++)[.,]\d\d?"
_GROUPED_WHOLE = r"[1-9]\d{0,2}(?:(?:\.\d{3})++|(?:,\d{3})++)"
_MAGNITUDE = rf"(?:{_WITH_CENTS}|{_GROUPED_WHOLE}|\d++)"
_AMOUNT = rf"\A(?:-?{_MAGNITUDE}|\({_MAGNITUDE}\))\z"
_THOUSANDS_SEPARATOR = r"[.,](?=\d{3})"


def parse_quantity(text: ColumnOrName) -> Column:
    """Parse a signed 32-bit integer. Negative quantities represent refunds and are preserved."""
    text = as_column(text)
    return when(text.rlike(_WHOLE_NUMBER), text.try_cast("int"))


def parse_money(text: ColumnOrName) -> Column:
    """Parse an amount as ``decimal(10,2)``, accepting a dot or comma as the decimal separator.

    ``$``, ``USD`` and spaces are ignored; parentheses or a minus sign make it negative. Prices
    have two decimal places, so a dot or comma is a thousands separator before three digits
    (``1.000`` is 1000) and a decimal separator before the last one or two (``1.234,56``, ``12,5``).
    """
    text = as_column(text)
    without_dollar = remove_tokens(text, ["$"])
    stripped = remove_tokens(strip_currency_code(without_dollar), [" "])
    signed_decimal = translate(
        regexp_replace(stripped, _THOUSANDS_SEPARATOR, ""), ",()", ".-"
    )
    return (
        when(text.rlike(_CANONICAL_AMOUNT), without_dollar)
        .when(stripped.rlike(_AMOUNT), signed_decimal)
        .try_cast(PRICE_TYPE)
    )


def parse_plain_amount(text: ColumnOrName) -> Column:
    """Parse a plain decimal (sign, digits, one dot) like a SQL cast, rounding half up to cents."""
    return regexp_substr(text, lit(_PLAIN_AMOUNT)).try_cast(PRICE_TYPE)


def strip_currency_code(text: ColumnOrName) -> Column:
    """Remove ``USD``, ignoring case."""
    return regexp_replace(text, "(?i)USD", "")


def apply_accounting_sign(amount: Column, text: ColumnOrName) -> Column:
    """Negate ``amount`` if its source text starts with an opening parenthesis."""
    sign = when(as_column(text).startswith("("), -1).otherwise(1)
    return (amount * sign.cast("decimal(1,0)")).cast(PRICE_TYPE)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
