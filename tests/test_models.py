"""Tests for model performance on holdout data, data leakage and handling of small datasets."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from math import isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, rtrim, trunc

from orderlens.jobs import training
from orderlens.models import city_spellings, order_risk
from orderlens.models.forecast import forecast_revenue
from orderlens.models.segments import segment_customers
from orderlens.operators.joins import update_where
from orderlens.queries import estimates
from orderlens.sources.datasets import read_table, read_tables
from tests.support import assert_same_rows, make_production_df, run_sql, collect_tuples

JULY = date(2023, 7, 1)
OCTOBER = date(2023, 10, 1)

# Model query -> reference SQL for the output columns that do not depend on the fitted model.
FIXED_COLUMNS = {
    estimates.learn_city_spellings: "spellings_to_predict",
    estimates.impute_missing_categories: "rows_to_categorise",
    estimates.predict_failed_orders: "held_out_outcomes",
    estimates.forecast_revenue: "actual_revenue",
    estimates.segment_customers: "customer_traits",
}


@pytest.mark.parametrize("query", FIXED_COLUMNS)
def test_every_row_has_valid_prediction(spark, data_dir, query):
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, FIXED_COLUMNS[query])
    assert_same_rows(actual.select(expected.schema.names), expected)
    for row in actual.to_pylist():
        assert 0 <= row.get("risk", row.get("confidence", 0)) <= 1
        assert isfinite(row.get("forecast_revenue", 0))
        assert row.get("segment", 0) in range(5)
        assert row.get("predicted_category", "") is not None


def test_city_spelling_model_is_accurate_without_label_leakage(
    spark, warehouse, shop_dir
):
    reviews_df, staged_df = read_tables(spark, shop_dir, "city_reviews", "raw_orders")
    result_df = training.train_city_spelling_model(
        warehouse, reviews_df, staged_df, OCTOBER
    )
    predictions = dict(collect_tuples(result_df, "spelling", "predicted_city"))
    labels = collect_tuples(
        city_spellings.normalise_reviews(reviews_df), "spelling", "city", "reviewed_on"
    )
    train_spellings = {spelling for spelling, _, day in labels if day < OCTOBER}
    holdout_results = [
        (predictions[s] == city, s in train_spellings)
        for s, city, day in labels
        if day >= OCTOBER
    ]

    report = warehouse.read("reports.city_spellings").first()
    assert report.accuracy == pytest.approx(
        np.mean([correct for correct, _ in holdout_results])
    )
    assert report.unseen_accuracy == pytest.approx(
        np.mean([correct for correct, seen in holdout_results if not seen])
    )
    assert report.accuracy >= 0.9
    assert report.unseen_accuracy >= 0.85

    saved_model = training.load_model(warehouse, "city_spellings")
    assert_same_rows(
        city_spellings.predict(saved_model, result_df.select("spelling")), result_df
    )
    masked_df = update_where(
        reviews_df, {"city": lit("?")}, col("reviewed_on") >= OCTOBER
    )
    assert_same_rows(
        training.train_city_spelling_model(warehouse, masked_df, staged_df, OCTOBER),
        result_df,
    )


def test_imputes_categories_for_seen_and_unseen_product_names(
    spark, warehouse, large_shop_dir
):
    orders_df = read_table(spark, large_shop_dir, "published_orders")
    result_df = training.impute_categories(warehouse, orders_df, datetime(2023, 7, 1))
    rows = collect_tuples(
        result_df.join(orders_df.select("id", lower(rtrim("product_name"))), "id")
    )
    assert len({(name, prediction) for *_, prediction, name in rows}) == len(
        {name for *_, name in rows}
    )

    report = warehouse.read("reports.categories").first()
    matches = [
        label == prediction for _, label, prediction, _ in rows if label is not None
    ]
    assert report.accuracy == pytest.approx(np.mean(matches))
    assert report.accuracy >= 0.9
    assert report.unseen_rows >= 500
    assert report.unseen_accuracy >= 0.75


@pytest.mark.parametrize("known", [None, "toys"])
def test_category_imputation_with_zero_or_one_training_example(spark, warehouse, known):
    example = {"product_name": "Robot", "product_category": known}
    orders_df = make_production_df(spark, example, {"product_name": "42"})
    result_df = training.impute_categories(warehouse, orders_df, datetime(2030, 1, 1))
    assert set(collect_tuples(result_df, "predicted_category")) == {(known,)}


def test_risk_model_ranks_failures_higher_without_target_leakage(
    spark, warehouse, shop_dir
):
    orders_df = read_table(spark, shop_dir, "published_orders")
    scored_df = training.predict_failed_orders(warehouse, orders_df, JULY)
    rows = collect_tuples(scored_df)
    failed_scores, delivered_scores = (
        np.array([r for _, f, r in rows if f is label]) for label in (True, False)
    )
    auc = (np.sign(failed_scores[:, None] - delivered_scores).mean() + 1) / 2
    assert warehouse.read("reports.order_risk").first().area_under_roc == pytest.approx(
        auc
    )
    assert auc >= 0.63

    leakage_columns = (
        "order_status",
        "ship_date",
        "quantity",
        "total_price",
        "created_at",
    )
    masked_df = update_where(orders_df, dict.fromkeys(leakage_columns, lit(None)))
    saved_model = training.load_model(warehouse, "order_risk")
    rescored_df = order_risk.score(
        saved_model, masked_df.filter(col("order_date") >= JULY)
    )
    assert_same_rows(rescored_df.drop("failed"), scored_df.drop("failed"))


def test_forecast_beats_prior_year_mean_without_lookahead(spark, large_shop_dir):
    orders_df = read_table(spark, large_shop_dir, "published_orders")
    forecast_df, errors_df = forecast_revenue(orders_df, JULY)
    monthly_errors = Counter()
    for _, month, forecast, actual in collect_tuples(forecast_df):
        monthly_errors[month] += forecast - float(actual)
    totals = dict(collect_tuples(run_sql(large_shop_dir, "monthly_revenue")))
    mean = (
        sum(
            v
            for month, v in totals.items()
            if month and date(2022, 7, 1) <= month < JULY
        )
        / 12
    )
    forecast_error = sum(map(abs, monthly_errors.values()))
    baseline_error = float(sum(abs(mean - totals[month]) for month in monthly_errors))
    assert tuple(errors_df.first()) == pytest.approx((forecast_error, baseline_error))
    assert forecast_error <= 0.8 * baseline_error

    train_only_forecast_df, _ = forecast_revenue(
        orders_df.filter(col("order_date") < JULY), JULY
    )
    assert_same_rows(
        train_only_forecast_df.drop("actual_revenue"),
        forecast_df.drop("actual_revenue"),
    )


@pytest.mark.parametrize(
    "lost", ["2023-05-01", "2023-02-01", "2022-09-01", "2022-06-01"]
)
@pytest.mark.parametrize("days_left", [0, 3])
def test_forecast_is_robust_to_missing_or_partial_month(
    spark, large_shop_dir, lost, days_left
):
    orders_df = read_table(spark, large_shop_dir, "published_orders")
    is_missing = (trunc("order_date", "month") == lost) & (
        F.day("order_date") > days_left
    )
    forecast_error, baseline_error = forecast_revenue(
        orders_df.filter(~is_missing), JULY
    ).errors.first()
    assert forecast_error <= 0.8 * baseline_error


@pytest.mark.parametrize(
    ("stand_in_day", "stand_in_rows"), [(date(2020, 7, 1), 1), (date(1900, 1, 1), 40)]
)
def test_forecast_captures_trend_and_seasonality_despite_placeholder_dates(
    spark, stand_in_day, stand_in_rows
):
    def make_monthly_orders(month_index):
        day = date(2021 + month_index // 12, month_index % 12 + 1, 9)
        row = {
            "order_date": day,
            "total_price": Decimal(f"{100 * 1.02**month_index:.2f}"),
        }
        return [row] * (4 if day.month == 11 else 2)

    history = [
        row for month_index in range(36) for row in make_monthly_orders(month_index)
    ]
    placeholder_orders = [
        {"order_date": stand_in_day, "total_price": Decimal(1)}
    ] * stand_in_rows
    forecast_df, _ = forecast_revenue(
        make_production_df(spark, *placeholder_orders, *history), JULY
    )
    forecasts, actuals = zip(
        *collect_tuples(forecast_df, "forecast_revenue", "actual_revenue")
    )
    assert forecasts == pytest.approx([float(actual) for actual in actuals], rel=0.05)


def test_segments_are_compact_and_non_empty(spark, shop_dir):
    rows = collect_tuples(
        estimates.segment_customers(spark, shop_dir).drop("customer_id")
    )
    recency, order_counts, revenue, segment_ids = np.array(rows, float).T
    features = np.column_stack(
        [recency, np.log1p(order_counts), np.log1p(revenue.clip(0))]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment_ids) == set(range(5))

    centroids = np.array(
        [features[segment_ids == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    within_cluster_errors = squared_distances[
        np.arange(len(features)), segment_ids.astype(int)
    ]
    assert within_cluster_errors.sum() <= 0.4 * (features**2).sum()
    assert np.mean(squared_distances.argmin(axis=1) == segment_ids) >= 0.97


def test_identical_customers_share_one_segment(spark):
    orders_df = make_production_df(
        spark, *[{"customer_id": c, "order_date": JULY} for c in "abc"]
    )
    assert_same_rows(segment_customers(orders_df), [(c, 0, 1, 0, 0) for c in "abc"])
