"""A naive Bayes classifier for short texts. It trains in one pass and scores inside the JVM."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, avg, col, count, count_if, desc, lit, when

# Tokens are hashed to this many features, so model size does not grow with the training data.
NUM_FEATURES = 1 << 13
SMOOTHING = 0.05
# The model stores one weight per feature and label, so this limit caps it at 64 MB.
MAX_LABELS = 1_000


def train_classifier(training_df: DataFrame) -> PipelineModel | None:
    """Train on ``tokens``, a non-null ``label`` and a ``weight``. Return None for empty input.

    Labels may be free text, so only the top ``MAX_LABELS`` by total weight are used.
    """
    label_weights = training_df.groupBy("label").agg(F.sum("weight").alias("weight"))
    labels = [
        row.label
        for row in label_weights.orderBy(desc("weight"), "label").take(MAX_LABELS)
    ]
    if not labels:
        return None
    label_indexer = StringIndexerModel.from_labels(
        sorted(labels), "label", "class", handleInvalid="skip"
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    naive_bayes = NaiveBayes(labelCol="class", weightCol="weight", smoothing=SMOOTHING)
    model = naive_bayes.fit(hashing_tf.transform(label_indexer.transform(training_df)))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
    )
    return PipelineModel([hashing_tf, model, label_decoder])


def classify(model: PipelineModel | None, df: DataFrame, tokens: Column) -> DataFrame:
    """Add the ``predicted`` label and its ``confidence``, or null and 0 if ``model`` is None."""
    if model is None:
        return df.withColumns(
            {"predicted": lit(None).cast("string"), "confidence": lit(0.0)}
        )
    confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
    scored_df = model.transform(df.withColumn("tokens", tokens))
    return scored_df.select(*df.columns, "predicted", confidence)


def accuracy(holdout_df: DataFrame, is_correct: Column, is_seen: Column) -> DataFrame:
    """Return one row with the prediction accuracy, overall and for texts not seen in training."""
    correct_indicator = is_correct.cast("double")
    return holdout_df.agg(
        count("*").alias("held_out_rows"),
        avg(correct_indicator).alias("accuracy"),
        count_if(~is_seen).alias("unseen_rows"),
        avg(when(~is_seen, correct_indicator)).alias("unseen_accuracy"),
    )
