"""Cancellation and return risk, predicted from the features available when an order is placed.

The model is a logistic regression on category, payment method, discount and unit price. Status,
ship date, quantity, total and creation time are excluded to prevent target leakage.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    log1p,
    regexp_extract,
    when,
)

from orderlens.functions.labels import is_one_of
from orderlens.functions.measures import total
from orderlens.functions.text import all_not_null, fold_case
from orderlens.sources.scratch import checkpoint_rows

FAILED_STATUSES = ("Cancelled", "Returned")

NUM_FEATURES = 1 << 12
REGULARISATION = 0.01

# Many discount codes are used only once, so the feature is the advertised size, e.g. 10 for SAVE10.
_DISCOUNT_SIZE = r"\A\D+(\d\d?) *\z"


def is_failed() -> Column:
    """Return true for cancelled or returned orders, false if delivered and null if still open."""
    return (
        when(is_one_of("order_status", FAILED_STATUSES), True)
        .when(is_one_of("order_status", ["Delivered"]), False)
        .alias("failed")
    )


def train(orders: DataFrame) -> PipelineModel:
    """Train the model on orders with a known outcome.

    Orders with identical features and label are aggregated into one weighted row, so the
    optimiser iterates over a table of bounded size. A prior row with weight 0.5 is added for each
    class, which keeps the fit defined when one or both classes are missing.
    """
    features = _feature_columns()
    observed_df = (
        orders.withColumns({**features, "label": is_failed().cast("double")})
        .filter(all_not_null("label"))
        .groupBy(*features, "label")
        .agg(count("*").cast("double").alias("weight"))
    )
    prior_df = orders.sparkSession.sql(
        "SELECT explode(array(0D, 1D)) AS label, 0.5D AS weight"
    )
    training_df = checkpoint_rows(
        observed_df.unionByName(prior_df, allowMissingColumns=True)
    )
    stages = [
        FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=NUM_FEATURES
        ),
        LogisticRegression(weightCol="weight", regParam=REGULARISATION, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(training_df)


def score(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Return each order's ``id``, ``failed`` outcome (null if unknown) and predicted ``risk``."""
    risk = vector_to_array(col("probability"))[1].alias("risk")
    return model.transform(orders.withColumns(_feature_columns())).select(
        "id", is_failed(), risk
    )


def evaluate(scored_df: DataFrame) -> DataFrame:
    """Return one row with the count and ROC AUC of the scored orders with a known outcome."""
    label = col("failed").cast("double").alias("label")
    score_counts = checkpoint_rows(
        scored_df.filter(all_not_null("failed")).groupBy(label, "risk").count()
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="count", numBins=0
    )
    has_both_classes = score_counts.select("label").distinct().count() == 2
    auc = lit(evaluator.evaluate(score_counts) if has_both_classes else None).cast(
        "double"
    )
    return score_counts.agg(
        total("count").alias("held_out_rows"), auc.alias("area_under_roc")
    )


def _feature_columns() -> dict[str, Column]:
    price = col("unit_price")
    discount = regexp_extract("discount_code", _DISCOUNT_SIZE, 1)
    return {
        "category": fold_case("product_category"),
        "payment": fold_case("payment_method"),
        "has_code": isnotnull("discount_code"),
        "discount": when(discount != "", discount.cast("double")),
        "price_missing": price.isNull(),
        "price_level": F.round(log1p(F.abs(price)) * 2) / 2,
    }
