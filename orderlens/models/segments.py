"""Customer segmentation by recency, frequency and monetary value (RFM), using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    unix_date,
)

from orderlens.functions.text import all_not_null
from orderlens.plans.customers import compute_customer_totals
from orderlens.sources.scratch import checkpoint_rows

# k-means can converge to a poor local optimum. Retry with the next seed if a cluster is empty or
# more than this fraction of the variance is unexplained, and keep the best attempt.
ACCEPTABLE_FIT_THRESHOLD = 0.35
SEEDS = (11, 23, 37)


def segment_customers(orders: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each customer's ``recency_days``, ``orders``, ``revenue`` and ``segment``.

    Orders and revenue are log-transformed so that a few large accounts do not form their own
    segments. All three features are standardised. Segments are numbered by ascending revenue.
    """
    customers = checkpoint_rows(
        compute_customer_totals(orders.filter(all_not_null("order_date")))
    )
    last_order_day = unix_date("last_order_date")
    features = [-last_order_day, log1p("orders"), log1p(greatest("revenue", lit(0)))]
    num_customers, max_day, means, stddevs = customers.agg(
        count("*"),
        F.max(last_order_day),
        array(*map(avg, features)),
        array(*map(stddev_pop, features)),
    ).first()
    columns = [
        "customer_id",
        (lit(max_day) - last_order_day).alias("recency_days"),
        "orders",
        "revenue",
    ]
    if num_customers == 0:
        return customers.select(*columns, lit(0).alias("segment"))

    standardised = [
        (x - mean) / (stddev or 1.0)
        for x, mean, stddev in zip(features, means, stddevs)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    model = _fit_kmeans(
        features_df,
        num_segments,
        variance=num_customers * sum(stddev > 0 for stddev in stddevs),
    )
    cluster_revenues = [
        (centroid[-1], index) for index, centroid in enumerate(model.clusterCenters())
    ]
    segment_ids = lit(
        [sorted(cluster_revenues).index(entry) for entry in cluster_revenues]
    )
    return model.transform(features_df).select(
        *columns, segment_ids[col("prediction")].alias("segment")
    )


def _fit_kmeans(
    features_df: DataFrame, num_clusters: int, variance: float
) -> KMeansModel:
    attempts = []
    for seed in SEEDS:
        model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.01).fit(
            features_df
        )
        num_empty = num_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        cost = model.summary.trainingCost
        if not num_empty and cost <= ACCEPTABLE_FIT_THRESHOLD * variance:
            return model
        attempts.append((num_empty, cost, seed, model))
    return min(attempts)[-1]
