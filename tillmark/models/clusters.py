"""Customer segmentation with k-means clustering."""

from datetime import datetime
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.operators.encoding import Scaling
from tillmark.operators.segments import rfm_values
from tillmark.session import run_concurrently, materialise
from tillmark.settings import SEED

_CLUSTER_FEATURES = {
    "z_recency": "days_since_last_purchase",
    "z_frequency": "purchase_frequency",
    "z_value": "customer_lifetime_value",
}


def cluster_customers(
    purchases: DataFrame,
    as_of: datetime,
    num_clusters: int = 5,
    num_runs: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Cluster customers by the z-scores of their log recency, frequency and lifetime value.

    K-means finds only a local optimum, so it is run from several `starts` and the tightest result is kept.
    """
    log_features = [
        F.log1p(F.greatest(source, F.lit(0))).alias(feature)
        for feature, source in _CLUSTER_FEATURES.items()
    ]
    customers = rfm_values(purchases, as_of).select("customer_id", *log_features)
    customers = materialise(customers.sortWithinPartitions("customer_id"))
    scaled_df = customers.withColumns(
        dict(
            zip(
                _CLUSTER_FEATURES,
                Scaling.fit(customers, list(_CLUSTER_FEATURES)).z_scores(),
            )
        )
    )
    if scaled_df.isEmpty():
        return scaled_df.withColumn("cluster_id", F.lit(0))

    features_df = scaled_df.withColumn(
        "features", array_to_vector(F.array(*_CLUSTER_FEATURES))
    )
    estimators = [
        KMeans(
            k=num_clusters,
            seed=seed + run,
            maxIter=300,
            tol=1e-3,
            predictionCol="cluster_id",
        )
        for run in range(num_runs)
    ]
    models = run_concurrently(
        purchases.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
