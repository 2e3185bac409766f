"""Tests for monthly order arrival lag metrics, using synthetic data."""

from datetime import date, datetime

from orderlens.plans.history import compute_arrival_lags
from orderlens.sources.datasets import read_table
from tests.support import MONDAY, TUESDAY, assert_same_rows, make_staged_df

LATE_TIMESTAMP = datetime(2024, 7, 10)


def test_arrival_lag_uses_last_change_to_order_month_or_total(spark):
    versions = [
        ("punctual", "4/1/2024", "10", TUESDAY),
        ("punctual", "2024-04-02", "$10.00", LATE_TIMESTAMP),
        ("corrected", "4/1/2024", "10", MONDAY),
        ("corrected", "4/1/2024", "12", LATE_TIMESTAMP),
        ("moved", "4/1/2024", "10", MONDAY),
        ("moved", "7/9/2024", "10", LATE_TIMESTAMP),
        ("wrong year", "4/1/2034", "10", MONDAY),
        ("published long ago", "4/1/2021", "10", LATE_TIMESTAMP),
        ("undated", "soon", "10", MONDAY),
    ]
    columns = ("order_id", "order_date", "total_price", "loaded_at")
    lags_df = compute_arrival_lags(
        make_staged_df(spark, *[dict(zip(columns, row)) for row in versions])
    )
    assert_same_rows(
        lags_df,
        [
            (date(2024, 4, 1), 2, 1, 1, 100, 100, 0, 0),
            (date(2024, 7, 1), 1, 0, 1, 1, 1, 0, 0),
            (date(2034, 4, 1), 0, 0, None, None, None, 1, 0),
            (date(2021, 4, 1), 0, 0, None, None, None, 0, 1),
        ],
    )


def test_median_lag_is_non_negative_and_most_orders_arrive_on_time(spark, shop_dir):
    lags_df = compute_arrival_lags(read_table(spark, shop_dir, "raw_orders"))
    assert lags_df.filter(
        "median_days < 0 OR (orders > 100 AND 2 * late_orders > orders)"
    ).isEmpty()
