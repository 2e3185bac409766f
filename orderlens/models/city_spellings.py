"""Map misspelled city names to known cities with a classifier trained on reviewed spellings.

A typo only affects the nearby character bigrams and trigrams, so the rest still identify the
correct city. "None of the known cities" is treated as a regular class.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    from_json,
    isnotnull,
    lit,
    struct,
    to_json,
)

from orderlens.functions.text import character_ngrams, all_not_null, normalise
from orderlens.models.classifier import accuracy, classify, train_classifier
from orderlens.operators.joins import join_lookup


def normalise_reviews(reviews: DataFrame) -> DataFrame:
    """Lowercase and trim ``spelling``, dropping reviews where it is missing."""
    return reviews.withColumn("spelling", normalise("spelling")).filter(
        all_not_null("spelling")
    )


def train(train_df: DataFrame) -> PipelineModel | None:
    """Train on reviewed spellings. Conflicting labels for a spelling are weighted by count."""
    label_counts = train_df.groupBy("spelling", "city").agg(count("*").alias("weight"))
    label = to_json(struct("city")).alias("label")
    return train_classifier(
        label_counts.select(_spelling_ngrams().alias("tokens"), label, "weight")
    )


def predict(model: PipelineModel | None, spellings: DataFrame) -> DataFrame:
    """Return ``predicted_city`` (null if none) and a confidence for each lowercase ``spelling``."""
    city = from_json("predicted", "city string")["city"].alias("predicted_city")
    return classify(model, spellings, _spelling_ngrams()).select(
        "spelling", city, "confidence"
    )


def evaluate(
    predictions: DataFrame, test_df: DataFrame, train_df: DataFrame
) -> DataFrame:
    """Compute prediction accuracy on held-out reviews."""
    seen = train_df.select("spelling", lit(True).alias("seen")).distinct()
    eval_df = join_lookup(
        test_df, predictions.join(seen, "spelling", "left"), ["spelling"]
    )
    return accuracy(
        eval_df, col("city").eqNullSafe(col("predicted_city")), isnotnull("seen")
    )


def _spelling_ngrams() -> Column:
    padded = concat(lit(" "), "spelling", lit(" "))
    return concat(character_ngrams(padded, 2), character_ngrams(padded, 3))
