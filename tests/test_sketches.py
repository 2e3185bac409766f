"""Tests that sketch estimates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter

from orderlens.plans import sketches
from orderlens.queries import estimates
from orderlens.sources.datasets import read_table
from tests.support import run_sql, collect_tuples


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2 if exact else 0)


def assert_frequent_values(actual, data_dir):
    counts = Counter(
        {
            row[:2]: row[2]
            for row in collect_tuples(run_sql(data_dir, "exact_value_counts"))
        }
    )
    column_totals = Counter(column for column, _ in counts.elements())
    reported = {
        (column, value): count for column, value, count in collect_tuples(actual)
    }
    assert {
        key for key, count in counts.items() if count * 500 >= column_totals[key[0]]
    } <= set(reported)
    for key, estimate in reported.items():
        assert (
            counts[key] >= 0.001 * column_totals[key[0]] >= abs(estimate - counts[key])
        )


def assert_quantiles(actual, data_dir):
    exact = {
        row[:2]: row[2] for row in collect_tuples(run_sql(data_dir, "sorted_prices"))
    }
    rows = collect_tuples(actual)
    assert {row[:3] for row in rows} == {
        (*key, p) for key in exact for p in (1, 25, 50, 75, 99)
    }
    for category, column, percentile, count, price in rows:
        values = exact[category, column]
        min_rank = bisect_left(values, price) + 1
        max_rank = bisect_right(values, price)
        tolerance = 0.005 * count + 1
        assert count == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_column_cardinalities(spark, data_dir):
    profile = run_sql(data_dir, "profile_staging")
    exact = dict(collect_tuples(profile, "column_name", "distinct_values"))
    estimated = dict(
        collect_tuples(estimates.approx_column_cardinality(spark, data_dir))
    )
    assert estimated.keys() == exact.keys()
    assert all(is_close(estimated[column], exact[column]) for column in exact)


def test_active_customers_are_not_double_counted_in_period_rollups(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in collect_tuples(run_sql(data_dir, "exact_active_customers"))
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_tuples(estimates.approx_active_customers(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    assert all(all(map(is_close, estimated[period], exact[period])) for period in exact)


def test_price_quantiles(spark, data_dir):
    assert_quantiles(estimates.approx_price_quantiles(spark, data_dir), data_dir)


def test_frequent_values(spark, data_dir):
    assert_frequent_values(estimates.approx_frequent_values(spark, data_dir), data_dir)


def test_error_bounds_hold_when_merging_full_sketches_across_partitions(
    spark, large_shop_dir
):
    staged = read_table(spark, large_shop_dir, "raw_orders").repartition(7)
    frequent_values = sketches.estimate_frequent_values(
        staged, estimates.WATCHED_COLUMNS
    )
    assert_frequent_values(frequent_values, large_shop_dir)
    orders = read_table(spark, large_shop_dir, "published_orders").repartition(3)
    assert_quantiles(sketches.estimate_price_quantiles(orders), large_shop_dir)
