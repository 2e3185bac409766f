"""Tests for deduplicating and cleaning staged orders. All rows are synthetic."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, rand

from orderlens.functions.dates import parse_date
from orderlens.operators.patterns import MAX_INLINE_RULES
from orderlens.plans.cleaning import CLEANERS, clean_orders, get_strict_cleaners
from orderlens.plans.legacy import clean_orders_as_written
from tests.support import (
    MONDAY,
    TUESDAY,
    assert_same_rows,
    make_rules_df,
    make_staged_df,
    collect_tuples,
)

# Column name -> (staged value, corrected value, legacy value).
DIRTY_ORDER = {
    "order_id": ("ORD-7 ", "ORD-7", "ORD-7"),
    "customer_id": ("cust-2", "cust-2", "cust-2"),
    "order_date": ("Mar 05, 2024", date(2024, 3, 5), date(2024, 3, 5)),
    "ship_date": ("3/9/2024", date(2024, 3, 9), date(2024, 3, 5)),
    "product_id": (" P-1", "P-1", "P-1"),
    "product_category": ("  ", None, None),
    "product_name": ("Lamp  27 ", "Lamp  27", "Lamp  27"),
    "quantity": ("", None, 0),
    "unit_price": ("1.234,56", Decimal("1234.56"), Decimal("123456")),
    "total_price": ("$(5.00)", Decimal("-5"), Decimal("5")),
    "discount_code": (" na", None, " NA"),
    "payment_method": (" cc", "Credit Card", " cc"),
    "city": ("aPris", "Paris", "Paris"),
    "zip_code": ("123", "75001", "75001"),
    "order_status": ("DELIVRED ", "Delivered", "Delivered"),
}

KEYS = ("order_id", "customer_id", "quantity")
DUPLICATES = [
    *[("a", "x", "1")] * 2,
    ("b", "x", "3"),
    ("b", "x", "2"),
    ("c ", "x", "1"),
    (" d", "x", "1"),
    ("e", "x", "1"),
    ("E", "x", "1"),
    ("f", None, "1"),
    ("", "x", "1"),
    ("", "x", "2"),
    *[(None, None, "1")] * 2,
]


@pytest.mark.parametrize(
    ("clean", "column"), [(clean_orders, 1), (clean_orders_as_written, 2)]
)
def test_cleans_every_column_of_dirty_order(spark, lookups, clean, column):
    staged_df = make_staged_df(
        spark, {name: values[0] for name, values in DIRTY_ORDER.items()}
    )
    cleaned_row = clean(staged_df, *lookups).select(*DIRTY_ORDER).first().asDict()
    assert cleaned_row == {name: values[column] for name, values in DIRTY_ORDER.items()}


def test_duplicates_and_missing_keys(spark, lookups):
    staged_df = make_staged_df(spark, *[dict(zip(KEYS, row)) for row in DUPLICATES])
    common_rows = [("a", "x", 1), ("b", "x", 2), ("c", "x", 1), ("E", "x", 1)]
    assert_same_rows(
        clean_orders(staged_df, *lookups).select(*KEYS),
        [
            *common_rows,
            ("d", "x", 1),
            ("f", None, 1),
            (None, "x", 1),
            (None, "x", 2),
            (None, None, 1),
        ],
    )
    assert_same_rows(
        clean_orders_as_written(staged_df, *lookups).select(*KEYS),
        [
            *common_rows,
            ("d", "x", None),
            ("f", None, None),
            ("", "x", 1),
            (None, None, None),
        ],
    )


def test_keeps_latest_record_without_filling_nulls_from_earlier_loads(spark, lookups):
    staged_df = make_staged_df(
        spark,
        {"quantity": "1", "city": "Berlin", "loaded_at": MONDAY},
        {"quantity": "2", "loaded_at": TUESDAY},
    )
    assert collect_tuples(clean_orders(staged_df, *lookups), "quantity", "city") == [
        (2, None)
    ]


def test_extra_deduplication_keys_preserve_line_items(spark, lookups):
    staged_df = make_staged_df(
        spark, *[{"product_id": item} for item in ("P-1", "P-2", "p-2 ", None)]
    )
    cleaned_df = clean_orders(staged_df, *lookups, extra_keys=["product_id"])
    assert_same_rows(cleaned_df.select("product_id"), [("P-1",), ("P-2",), (None,)])


def test_only_legacy_cleaning_nulls_cities_outside_batch_ranges(spark, lookups):
    cities = ["Bonn", "Krakow", " Berlin"]
    staged_df = make_staged_df(
        spark, *[{"order_id": city.strip(), "city": city} for city in cities]
    )
    corrected_df = clean_orders(staged_df, *lookups)
    legacy_df = clean_orders_as_written(staged_df, *lookups)
    assert_same_rows(corrected_df.select("city"), [("Bonn",), ("Krakow",), ("Berlin",)])
    assert_same_rows(legacy_df.select("city"), [("Bonn",), (None,), (None,)])


def test_strict_cleaning_fails_on_unparseable_but_not_missing_values(spark, lookups):
    clean_strictly = partial(clean_orders, cleaners=get_strict_cleaners())
    missing_value_df = make_staged_df(spark, {"quantity": " ", "unit_price": "-5"})
    assert len(clean_strictly(missing_value_df, *lookups).collect()) == 1
    with pytest.raises(SparkRuntimeException, match="unreadable unit_price: free"):
        clean_strictly(
            make_staged_df(spark, {"unit_price": "free"}), *lookups
        ).collect()


def test_supports_custom_cleaner_per_column(spark, lookups):
    cleaners = CLEANERS | {
        "order_date": partial(parse_date, extra_formats=["d.M.yyyy"])
    }
    staged_df = make_staged_df(
        spark, {"order_date": "25.3.2024", "ship_date": "26.3.2024"}
    )
    cleaned_df = clean_orders(staged_df, *lookups, cleaners=cleaners)
    assert collect_tuples(cleaned_df, "order_date", "ship_date") == [
        (date(2024, 3, 25), None)
    ]


@pytest.mark.parametrize("clean", [clean_orders, clean_orders_as_written])
def test_result_is_independent_of_duplicates_and_row_order(awkward_inputs, clean):
    staged_df, *lookups = awkward_inputs
    shuffled_df = (
        staged_df.union(staged_df).repartition(5).sortWithinPartitions(rand(1))
    )
    assert_same_rows(clean(shuffled_df, *lookups), clean(staged_df, *lookups))


@pytest.mark.parametrize("clean", [clean_orders, clean_orders_as_written])
def test_result_is_unchanged_when_rules_exceed_inline_limit(
    spark, awkward_inputs, clean
):
    staged_df, rules, city_zips = awkward_inputs
    nonmatching_rules = make_rules_df(
        spark, *[(f"%idle {n}%", "Idle", "a", "b") for n in range(MAX_INLINE_RULES)]
    )
    padded_rules = rules.union(
        nonmatching_rules.withColumn("rule_id", col("rule_id") + 100)
    )
    assert_same_rows(
        clean(staged_df, padded_rules, city_zips), clean(staged_df, rules, city_zips)
    )
