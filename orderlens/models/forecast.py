"""Monthly revenue forecasts per category, modelled as level * trend * seasonality.

A single category is too noisy to estimate seasonality, so trend and seasonality are fitted once,
on the shop-wide totals of all training months. Seasonality is estimated from row counts, which a
single mispriced order cannot distort. Each category's level comes from its last 12 months.

Months are weighted by reliability. Empty, sparse or outlier months, such as those caused by a
missing export or a placeholder date, have little influence on the forecast.
"""

from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, posexplode, when

from orderlens.functions.dates import month_from_number, month_number
from orderlens.functions.measures import money_total, revenue, row_count, total
from orderlens.functions.text import all_not_null, fold_case
from orderlens.sources.scratch import checkpoint_rows

MONTHS_PER_YEAR = 12

# Ridge penalty on the seasonal effects, since each is estimated from only a few observations.
SEASON_PENALTY = 0.1
# A month's weight halves at this age, and at this residual on the natural log scale.
HALF_WEIGHT_AGE = 3 * MONTHS_PER_YEAR
HALF_WEIGHT_RESIDUAL = 0.3


class Forecast(NamedTuple):
    """The forecast per category and month, and one row with the forecast and baseline errors."""

    rows: DataFrame
    errors: DataFrame


def forecast_revenue(
    orders: DataFrame, start_date: date, horizon_months: int = 6
) -> Forecast:
    """Forecast revenue from the month of ``start_date`` onwards, training on earlier months only.

    Later orders only supply ``actual_revenue``. Each error is the sum of the absolute errors of
    the monthly totals. The baseline predicts the mean monthly revenue of the preceding year.
    """
    start_month = (start_date.year - 1970) * MONTHS_PER_YEAR + start_date.month - 1
    month, amount = col("month"), col("revenue")
    monthly_df = checkpoint_rows(
        orders.filter(all_not_null("order_date"))
        .groupBy(
            fold_case("product_category").alias("product_category"),
            month_number("order_date").alias("month"),
        )
        .agg(revenue(), row_count())
    )
    training_df = monthly_df.filter(month < start_month)
    # Safe to collect: there is at most one row per calendar month.
    history = (
        training_df.groupBy(month - start_month)
        .agg(F.sum("row_count"), F.sum(amount))
        .collect()
    )
    reliability, factors = _compute_forecast_factors(
        np.array(sorted(history), float).reshape(-1, 3), horizon_months
    )
    weighted_revenue = amount.cast("double") * get(
        lit(reliability), (month - start_month + MONTHS_PER_YEAR).cast("int")
    )
    forecast_df = (
        training_df.groupBy("product_category")
        .agg(
            total(when(month >= start_month - MONTHS_PER_YEAR, amount))
            .cast("double")
            .alias("year_revenue"),
            total(weighted_revenue).alias("level"),
        )
        .select("*", posexplode(lit(factors)).alias("step", "share"))
        .withColumn("month", col("step") + start_month)
    )
    result_df = (
        forecast_df.unionByName(
            monthly_df.filter(month >= start_month), allowMissingColumns=True
        )
        .groupBy("product_category", month_from_number(month).alias("order_month"))
        .agg(
            F.sum(col("level") * col("share")).alias("forecast_revenue"),
            money_total(amount).alias("actual_revenue"),
            (F.sum("year_revenue") / MONTHS_PER_YEAR).alias("baseline_revenue"),
        )
        .filter(all_not_null("forecast_revenue"))
    )
    return Forecast(result_df.drop("baseline_revenue"), _compute_errors(result_df))


def _compute_forecast_factors(
    history: np.ndarray, horizon_months: int
) -> tuple[list[float], list[float]]:
    """Return reliability weights for the last 12 months and a factor for each forecast month.

    Each factor is relative to the reliability-weighted sum of those 12 months. The columns of
    ``history`` are the offset from the first forecast month, the row count and the revenue.
    """
    offsets = history[:, 0].astype(int)
    row_counts = history[:, 1]
    amounts = history[:, 2]
    median_count = np.median(row_counts[-MONTHS_PER_YEAR:]) if len(row_counts) else 1
    reliability = np.minimum(1, 2 * row_counts / median_count) ** 2
    weights = reliability * 0.5 ** (-offsets / HALF_WEIGHT_AGE)
    has_revenue = amounts > 0
    month_range = np.arange(-MONTHS_PER_YEAR, horizon_months)

    multipliers = np.ones(len(month_range))
    if np.sum(weights[has_revenue] > 0.1) > MONTHS_PER_YEAR:
        design_matrix = np.column_stack(
            [
                np.ones(len(offsets)),
                offsets,
                np.eye(MONTHS_PER_YEAR)[offsets % MONTHS_PER_YEAR],
            ]
        )
        coefficients, robust_weights = _fit_robust_ridge(
            design_matrix,
            np.log(row_counts),
            weights,
            [0, 0, *[SEASON_PENALTY] * MONTHS_PER_YEAR],
        )
        seasonality = coefficients[2:]
        reliability = reliability * robust_weights
        weights = weights * robust_weights
        deseasonalised = (
            np.log(amounts[has_revenue])
            - seasonality[offsets[has_revenue] % MONTHS_PER_YEAR]
        )
        (_, growth_rate), _ = _fit_robust_ridge(
            design_matrix[has_revenue, :2], deseasonalised, weights[has_revenue], [0, 0]
        )
        multipliers = np.exp(
            growth_rate * month_range + seasonality[month_range % MONTHS_PER_YEAR]
        )

    last_year_weights = np.zeros(MONTHS_PER_YEAR)
    last_year_weights[offsets[offsets >= -MONTHS_PER_YEAR]] = reliability[
        offsets >= -MONTHS_PER_YEAR
    ]
    return (
        last_year_weights.tolist(),
        (
            multipliers[MONTHS_PER_YEAR:]
            / (last_year_weights @ multipliers[:MONTHS_PER_YEAR] or 1)
        ).tolist(),
    )


def _fit_robust_ridge(
    design_matrix: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    penalties: list[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a ridge regression by iteratively reweighted least squares.

    Return the coefficients and a weight from 0 to 1 per observation, which is low for outliers.
    """
    robust_weights = np.ones(len(targets))
    for _ in range(20):
        weighted_design = design_matrix.T * weights * robust_weights
        coefficients = np.linalg.solve(
            weighted_design @ design_matrix + np.diag(penalties),
            weighted_design @ targets,
        )
        robust_weights = 1 / (
            1 + ((targets - design_matrix @ coefficients) / HALF_WEIGHT_RESIDUAL) ** 2
        )
    return coefficients, robust_weights


def _compute_errors(forecast_df: DataFrame) -> DataFrame:
    methods = ("forecast", "baseline")
    actual = col("actual_revenue")
    error_columns = [
        F.sum(col(f"{method}_revenue") - actual).alias(method) for method in methods
    ]
    monthly_errors = forecast_df.groupBy("order_month").agg(*error_columns)
    return monthly_errors.agg(
        *[F.sum(F.abs(method)).alias(f"{method}_error") for method in methods]
    )
