"""Data quality checks on quantities and prices, before and after parsing."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, when

from orderlens.functions.measures import money_total
from orderlens.functions.numbers import (
    MONEY_SYMBOLS,
    parse_money,
    parse_plain_amount,
    parse_quantity,
    apply_accounting_sign,
    strip_currency_code,
)
from orderlens.functions.text import remove_tokens, fold_case
from orderlens.operators.grouping import cell_counts, melt
from orderlens.operators.joins import join_lookup
from orderlens.operators.quantiles import build_cumulative_histogram, quantile_columns
from orderlens.plans.legacy import price_as_written
from orderlens.schemas import PRICE_COLUMNS

# Splits the 10^10 possible positive prices into 10^5 blocks of 10^5 prices each.
_PRICE_BLOCK_WIDTH = 1_000


def filter_by_quantity(staged: DataFrame, quantity: int) -> DataFrame:
    """Return the staged rows whose parsed quantity equals ``quantity``."""
    return staged.filter(parse_quantity("quantity") == quantity)


def find_non_numeric_amounts(
    staged: DataFrame, columns: Sequence[str], symbols: Sequence[str]
) -> DataFrame:
    """Return ``column_name`` and ``value`` for values still non-numeric with ``symbols`` removed."""
    is_non_numeric = parse_plain_amount(remove_tokens("value", symbols)).isNull()
    return melt(staged, columns).filter(isnotnull("value") & is_non_numeric)


def preview_prices(staged: DataFrame, limit: int = 20) -> DataFrame:
    """Return up to ``limit`` arbitrary rows with both prices before and after stripping symbols."""

    def strip_symbols(column: str) -> Column:
        return remove_tokens(
            strip_currency_code(remove_tokens(column, MONEY_SYMBOLS)), ["."]
        )

    amount = parse_plain_amount(remove_tokens("total_price", MONEY_SYMBOLS))
    return staged.select(
        "order_id",
        "unit_price",
        strip_symbols("unit_price").alias("clean_unit"),
        "total_price",
        strip_symbols("total_price").alias("clean_total"),
        apply_accounting_sign(amount, "total_price").alias("signed_total"),
    ).limit(limit)


def compare_price_rules(staged: DataFrame) -> DataFrame:
    """Compare corrected and legacy price parsing, with counts and sums per column and outcome."""
    corrected_price = col("corrected")
    legacy_price = col("as_written")
    outcome = (
        when(corrected_price == legacy_price, "same")
        .when(corrected_price != legacy_price, "different")
        .when(corrected_price.isNotNull(), "only corrected")
        .when(legacy_price.isNotNull(), "only as written")
        .otherwise("neither")
    )
    legacy_price_exprs = [
        when(col("column_name") == name, price_as_written(name, "value"))
        for name in PRICE_COLUMNS
    ]
    num_rows = col("row_count")
    return (
        cell_counts(staged, PRICE_COLUMNS)
        .withColumn("corrected", parse_money("value"))
        .withColumn("as_written", coalesce(*legacy_price_exprs))
        .groupBy("column_name", outcome.alias("outcome"))
        .agg(
            F.sum(num_rows).alias("row_count"),
            money_total(corrected_price * num_rows).alias("corrected_sum"),
            money_total(legacy_price * num_rows).alias("as_written_sum"),
        )
    )


def find_total_mismatches(orders: DataFrame) -> DataFrame:
    """Return rows whose total differs from quantity times unit price, with the mismatch type."""
    actual = col("total_price")
    expected = col("expected_total")
    mismatch_type = (
        when(actual == -expected, "sign")
        .when(F.abs(actual - expected) * 100 == 1, "rounding")
        .otherwise("amount")
    )
    return (
        orders.select("id", "quantity", "unit_price", "total_price")
        .withColumn("expected_total", col("quantity") * col("unit_price"))
        .filter(actual != expected)
        .withColumn("mismatch", mismatch_type)
    )


def find_price_outliers(
    orders: DataFrame, factor: int = 10, min_rows: int = 5
) -> DataFrame:
    """Return rows priced at least ``factor`` times above or below their product's median.

    Uses the exact lower median. Such outliers suggest a misparsed decimal separator. Products
    with fewer than ``min_rows`` positive prices have no reliable baseline and are skipped.
    """
    price = col("unit_price")
    median = col("median_price")
    priced_orders = orders.filter(isnotnull("product_id") & (price > 0)).select(
        "id", "product_id", price, fold_case("product_id").alias("product_key")
    )
    medians = (
        build_cumulative_histogram(
            priced_orders, ["product_key"], "unit_price", _PRICE_BLOCK_WIDTH
        )
        .filter(col("group_rows") >= min_rows)
        .groupBy("product_key")
        .agg(*quantile_columns("unit_price", {"median_price": Fraction(1, 2)}))
    )
    return (
        join_lookup(priced_orders, medians, ["product_key"], "inner")
        .filter((price >= median * factor) | (price * factor <= median))
        .drop("product_key")
    )
