"""Jobs that train models, evaluate them on a time-based holdout set and save the results.

Each job publishes a one-row report, ``reports.NAME``, with its holdout metrics. For saved models,
the report also stores the model path, so a model is only used after it has been evaluated.
"""

from __future__ import annotations

import logging
from datetime import date, datetime
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from orderlens.functions.dates import utc_timestamp_literal
from orderlens.functions.text import all_not_null, normalise
from orderlens.models import categories, city_spellings, forecast, order_risk
from orderlens.sources.scratch import checkpoint_rows
from orderlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def train_city_spelling_model(
    warehouse: Warehouse, reviews: DataFrame, staged: DataFrame, holdout_start: date
) -> DataFrame:
    """Train and save the ``city_spellings`` model, and score every staged or reviewed spelling."""
    labels = city_spellings.normalise_reviews(reviews)
    is_training = col("reviewed_on") < lit(holdout_start)
    model = city_spellings.train(labels.filter(is_training))
    spellings = labels.select("spelling").union(staged.select(normalise("city")))
    predictions = checkpoint_rows(
        city_spellings.predict(
            model, spellings.filter(all_not_null("spelling")).distinct()
        )
    )
    metrics = city_spellings.evaluate(
        predictions, labels.filter(~is_training), labels.filter(is_training)
    )
    _save_quality_report(
        warehouse, "city_spellings", metrics, model_path=_save_model(warehouse, model)
    )
    return predictions


def predict_failed_orders(
    warehouse: Warehouse, orders: DataFrame, holdout_start: date
) -> DataFrame:
    """Train and save the ``order_risk`` model, and score orders from ``holdout_start`` onwards.

    The saved model is reloaded, so the scores and report reflect the model used for new orders.
    """
    is_training = col("order_date") < lit(holdout_start)
    path = _save_model(warehouse, order_risk.train(orders.filter(is_training)))
    scored = order_risk.score(
        _load_model_from_path(warehouse, path), orders.filter(~is_training)
    )
    _save_quality_report(
        warehouse, "order_risk", order_risk.evaluate(scored), model_path=path
    )
    return scored


def impute_categories(
    warehouse: Warehouse, orders: DataFrame, holdout_start: datetime
) -> DataFrame:
    """Predict categories for named products that are uncategorised or in the holdout period."""
    products = categories.select_named_products(orders)
    is_training = isnotnull("product_category") & (
        col("created_at") < utc_timestamp_literal(holdout_start)
    )
    predictions = categories.predict(
        products.filter(is_training), products.filter(~is_training)
    )
    _save_quality_report(warehouse, "categories", categories.evaluate(predictions))
    return predictions.select("id", "product_category", "predicted_category")


def forecast_revenue(
    warehouse: Warehouse, orders: DataFrame, start: date, months: int = 6
) -> DataFrame:
    """Forecast revenue per category for ``months`` months, beginning in the month of ``start``."""
    predictions, error_metrics = forecast.forecast_revenue(orders, start, months)
    _save_quality_report(warehouse, "revenue_forecast", error_metrics)
    return predictions


def load_model(warehouse: Warehouse, name: str) -> PipelineModel | None:
    """Load the latest model saved under ``name``, or return None if there was no training data."""
    return _load_model_from_path(
        warehouse, warehouse.read(f"reports.{name}").first().model_path
    )


def _save_model(warehouse: Warehouse, model: PipelineModel | None) -> str | None:
    if model is None:
        return None
    path = f"models/{uuid4().hex}"
    model.save(f"{warehouse.root}/{path}")
    return path


def _load_model_from_path(
    warehouse: Warehouse, path: str | None
) -> PipelineModel | None:
    return None if path is None else PipelineModel.load(f"{warehouse.root}/{path}")


def _save_quality_report(
    warehouse: Warehouse, name: str, metrics: DataFrame, **metadata: str | None
) -> None:
    columns = [
        lit(value).cast("string").alias(column) for column, value in metadata.items()
    ]
    report = warehouse.save(f"reports.{name}", metrics.select("*", *columns))
    log.info("%s: %s", name, report.first().asDict())
