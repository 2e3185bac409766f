"""Bug-compatible implementation of the legacy cleaning rules.

These reproduce metrics that were published before the rules were corrected. They differ from
:mod:`orderlens.plans.cleaning` in that:

- a row whose id is null or starts with a space contributes no values, and blank ids are merged;
- the ship date is a copy of the order date, and a blank quantity is 0;
- commas are never decimal separators, and each price column has its own rule for dots;
- a leading space prevents the code, method, status and city rules from matching;
- a city outside the alphabetical range of every rule batch becomes null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    replace,
    rtrim,
    struct,
    trim,
    when,
)

from orderlens.functions.dates import parse_date
from orderlens.functions.labels import (
    ORDER_STATUSES,
    PAYMENT_METHODS,
    standardise,
    standardise_code,
)
from orderlens.functions.numbers import (
    MONEY_SYMBOLS,
    parse_plain_amount,
    parse_quantity,
    apply_accounting_sign,
    strip_currency_code,
)
from orderlens.functions.text import blank_to_null, remove_tokens, fold_case
from orderlens.operators.patterns import with_first_matching_rule
from orderlens.plans.cities import with_zip_from_lookup
from orderlens.plans.cleaning import aggregate_key_pairs
from orderlens.schemas import (
    DETAIL_COLUMNS,
    KEY_COLUMNS,
    ORDER_COLUMNS,
    PRICE_COLUMNS,
    PRODUCT_COLUMNS,
)

# LIKE pattern per price column for values whose dots are all treated as thousands separators.
DOT_THOUSANDS_PATTERNS = {"unit_price": "%.%,%", "total_price": "%.%.%"}


def clean_orders_as_written(
    staged: DataFrame, city_rules: DataFrame, city_zips: DataFrame
) -> DataFrame:
    """Return one row per key pair, with the 15 order columns cleaned by the legacy rules."""
    cleaned = _deduplicate_by_key_pair(staged).withColumns(
        {
            "order_date": parse_date("order_date"),
            **{name: blank_to_null(name) for name in PRODUCT_COLUMNS},
            "quantity": when(trim("quantity") == "", 0).otherwise(
                parse_quantity("quantity")
            ),
            **{name: price_as_written(name) for name in PRICE_COLUMNS},
            "discount_code": standardise_code("discount_code"),
            "payment_method": standardise("payment_method", PAYMENT_METHODS),
            "order_status": standardise("order_status", ORDER_STATUSES),
        }
    )
    with_ship_date = cleaned.withColumn("ship_date", col("order_date"))
    return with_zip_from_lookup(
        _with_legacy_city(with_ship_date, city_rules), city_zips
    )


def price_as_written(column: str, source: str | None = None) -> Column:
    """Parse a price with legacy rules: ``1.234,56`` is 123456 as a unit price and 1.23 as a total.

    ``column`` selects the parsing rule and is also the input column unless ``source`` is given.
    """
    raw_price = col(source or column)
    stripped = strip_currency_code(remove_tokens(raw_price, MONEY_SYMBOLS))
    dot_replacement = when(
        raw_price.like(DOT_THOUSANDS_PATTERNS[column]), ""
    ).otherwise(".")
    return apply_accounting_sign(
        parse_plain_amount(replace(stripped, lit("."), dot_replacement)), raw_price
    )


def _deduplicate_by_key_pair(staged: DataFrame) -> DataFrame:
    has_valid_order_id, has_valid_customer_id = (
        rtrim(name) == trim(name) for name in KEY_COLUMNS
    )
    newest_first = lit("1970-01-01").cast("timestamp_ntz") - col("loaded_at")
    tiebreakers_nulls_last = [
        sort_key for name in ORDER_COLUMNS for sort_key in (isnull(name), name)
    ]
    latest_row = F.min(
        when(
            has_valid_order_id & has_valid_customer_id,
            struct(newest_first, *tiebreakers_nulls_last),
        )
    )
    key_pairs = aggregate_key_pairs(staged, latest_row.alias("winner"))
    return key_pairs.select(
        *KEY_COLUMNS, *[f"winner.{name}" for name in DETAIL_COLUMNS]
    )


def _with_legacy_city(orders: DataFrame, city_rules: DataFrame) -> DataFrame:
    """Apply the city rules, setting cities outside every batch's range to null.

    Each batch ends with a catch-all rule with no city, so unmatched values in range are preserved.
    """
    catch_all_rules = city_rules.select(
        "range_from", "range_to", lit("%").alias("pattern")
    ).distinct()
    rules = city_rules.unionByName(catch_all_rules, allowMissingColumns=True)
    case_folded = orders.withColumn("_spelling", fold_case("city"))
    matched = with_first_matching_rule(case_folded, "_spelling", rules, usual="city")
    city = when(col("rule").isNotNull(), coalesce("rule.city", "city"))
    return matched.withColumn("city", city).select(*orders.columns)
