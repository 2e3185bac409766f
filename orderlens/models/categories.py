"""Predict a product's category from its name.

A name seen in training gets its most frequent category. An unseen name is classified by its
words; model numbers carry no category information and are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    regexp_extract_all,
    sqrt,
)

from orderlens.functions.text import all_not_null, fold_case
from orderlens.models.classifier import accuracy, classify, train_classifier
from orderlens.operators.joins import join_lookup
from orderlens.operators.ranking import first_row_per_key
from orderlens.sources.scratch import checkpoint_rows


def select_named_products(orders: DataFrame) -> DataFrame:
    """Keep rows that have a product name, and case-fold the name and category for comparison."""
    normalised_cols = {
        name: fold_case(name) for name in ("product_name", "product_category")
    }
    return orders.filter(all_not_null("product_name")).withColumns(normalised_cols)


def predict(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``predicted_category`` and a ``seen``-in-training flag to rows with a product name."""
    label_counts = checkpoint_rows(
        train_df.groupBy("product_name", col("product_category").alias("label")).count()
    )
    # Square-root weighting stops one best seller from dominating predictions for its brand name.
    weight = sqrt("count").alias("weight")
    model = train_classifier(
        label_counts.select(_words().alias("tokens"), "label", weight)
    )

    top_labels = first_row_per_key(
        label_counts, ["product_name"], [desc("count"), "label"]
    )
    names = (
        df.select("product_name").distinct().join(top_labels, "product_name", "left")
    )
    predictions = classify(model, names, _words()).select(
        "product_name",
        coalesce("label", "predicted").alias("predicted_category"),
        isnotnull("label").alias("seen"),
    )
    return join_lookup(df, checkpoint_rows(predictions), ["product_name"])


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy on the rows that have a ground-truth category."""
    is_correct = col("product_category").eqNullSafe(col("predicted_category"))
    return accuracy(
        predictions.filter(all_not_null("product_category")), is_correct, col("seen")
    )


def _words() -> Column:
    return regexp_extract_all("product_name", lit(r"[\p{L}\p{M}]+"), 0)
