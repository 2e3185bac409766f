"""Unit tests for column functions using synthetic inputs, many deliberately malformed."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from orderlens.functions import dates, labels, numbers, text
from orderlens.plans.legacy import price_as_written
from orderlens.session import temporary_settings
from tests.support import make_df, collect_tuples

MARCH_5 = date(2024, 3, 5)

# Raw string -> expected (legacy unit price, legacy total price, corrected amount).
MONEY_CASES = {
    "19.99": ("19.99", "19.99", "19.99"),
    "250": ("250", "250", "250"),
    "$1,234.56": ("1234.56", "1234.56", "1234.56"),
    "USD 45.10": ("45.1", "45.1", "45.1"),
    "45.1 usd": ("45.1", "45.1", "45.1"),
    "($1,200.50)": ("-1200.5", "-1200.5", "-1200.5"),
    "-7.25": ("-7.25", "-7.25", "-7.25"),
    "$(5.00)": ("5", "5", "-5"),
    "(-5)": ("5", "5", None),
    "1.234,56": ("123456", "1.23", "1234.56"),
    "1.234.56": (None, "123456", "1234.56"),
    "1.234.567": (None, "1234567", "1234567"),
    "12,50": ("1250", "1250", "12.5"),
    "1.000": ("1", "1", "1000"),
    "1,000": ("1000", "1000", "1000"),
    "0.125": ("0.13", "0.13", None),
    "99,999,999.99": ("99999999.99", "99999999.99", "99999999.99"),
}
INVALID_MONEY_STRINGS = [
    "100000000",
    "1e3",
    "free",
    "5\n",
    "1" + ",000" * 5000,
    "",
    None,
]
MONEY_CASES |= dict.fromkeys(INVALID_MONEY_STRINGS, (None, None, None))


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def apply(spark, request):
    """Evaluate a column function on string inputs, with and without ANSI mode."""

    def evaluate(function, values, column="value"):
        df = make_df(
            spark, f"{column} string", [(value,) for value in values]
        ).repartition(1)
        return dict(collect_tuples(df.select(column, function(column).alias("result"))))

    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate


def expected_money_amounts(parser_index):
    return {
        raw: amounts[parser_index] and Decimal(amounts[parser_index])
        for raw, amounts in MONEY_CASES.items()
    }


def test_money_parsing_with_legacy_and_corrected_rules(apply):
    assert apply(price_as_written, MONEY_CASES, "unit_price") == expected_money_amounts(
        0
    )
    assert apply(
        price_as_written, MONEY_CASES, "total_price"
    ) == expected_money_amounts(1)
    assert apply(numbers.parse_money, MONEY_CASES) == expected_money_amounts(2)


def test_parse_money_round_trips_supported_formats(apply):
    expected = {}
    for cents in [0, 5, 100, 99999, 100000, 123456789, 9999999999]:
        amount = Decimal(cents).scaleb(-2)
        grouped = f"{amount:,}"
        european = grouped.translate(str.maketrans(",.", ".,"))
        for formatted in (str(amount), grouped, european, grouped.replace(",", ".")):
            expected |= dict.fromkeys(
                [formatted, f"${formatted}", f" {formatted} USD"], amount
            )
            expected |= dict.fromkeys(
                [f"-{formatted}", f"(${formatted})", f"$({formatted})"], -amount
            )
    assert apply(numbers.parse_money, expected) == expected


def test_parse_date_round_trips_supported_formats(apply):
    days = [date(2023, 12, 25) + timedelta(offset) for offset in range(380)]
    expected = {
        formatted: day
        for day in days
        for formatted in (
            f"{day:%m/%d/%Y}",
            f" {day.month}/{day.day}/{day.year} ",
            f"{day:%Y-%m-%d}",
            f"{day:%Y/%m/%d}",
            f"{day:%b %d, %Y}",
            f"{day:%B} {day.day}, {day.year}".upper(),
        )
    }
    assert apply(dates.parse_date, expected) == expected


def test_ambiguous_and_invalid_dates_are_null(apply):
    values = [
        "25/03/2024",
        "02/30/2024",
        "2/29/1900",
        "3/5/24",
        "1/1/0000",
        "2024",
        "TBD",
        "",
        None,
    ]
    assert apply(dates.parse_date, values) == dict.fromkeys(values)


def test_extra_date_formats_are_tried_last(apply):
    expected = {
        "25/03/2024": date(2024, 3, 25),
        "03/05/2024": MARCH_5,
        "31/02/2024": None,
    }
    assert (
        apply(lambda column: dates.parse_date(column, ["d/M/yyyy"]), expected)
        == expected
    )


def test_parse_quantity(apply):
    valid_cases = {
        " 3 ": 3,
        "-1": -1,
        "+2": 2,
        "003": 3,
        "0": 0,
        "2147483647": 2**31 - 1,
    }
    expected = valid_cases | dict.fromkeys(
        ["2147483648", "2.0", "two", "3\t", "-", "", None]
    )
    assert apply(numbers.parse_quantity, expected) == expected


@pytest.mark.parametrize(
    ("clean", "expected"),
    [
        (
            text.blank_to_null,
            {" a  b ": "a  b", "\t": "\t", "\xa0": "\xa0", "  ": None},
        ),
        (
            labels.clean_discount_code,
            {"été10 ": "ÉTÉ10", "n/a": "N/A", " na": None, "None": None},
        ),
        (
            labels.clean_payment_method,
            {" cc": "Credit Card", "MoMo": "Mobile Money", "x ": "x"},
        ),
        (
            labels.clean_order_status,
            {"DELIVRED": "Delivered", "canceled": "canceled", " ": None},
        ),
    ],
)
def test_label_cleaning_is_correct_and_idempotent(apply, clean, expected):
    assert apply(clean, expected) == expected
    assert apply(lambda column: clean(clean(column)), expected) == expected


def test_shape_and_ngrams_handle_multibyte_characters(apply):
    shapes = {"Mar 05, 2024": "A 99, 9999", "é1": "é9"}
    assert apply(text.shape, shapes) == shapes
    bigrams = apply(lambda column: text.character_ngrams(column, 2), ["a🌿\nb", "a"])
    assert bigrams == {"a🌿\nb": ["a🌿", "🌿\n", "\nb"], "a": []}


def test_timestamp_literal_is_converted_to_utc(spark):
    noon_in_athens = datetime(2024, 3, 5, 12, tzinfo=timezone(timedelta(hours=2)))
    result_df = spark.range(1).select(dates.utc_timestamp_literal(noon_in_athens))
    assert collect_tuples(result_df) == [(datetime(2024, 3, 5, 10),)]
