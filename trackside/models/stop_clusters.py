"""Cluster stops with similar activity using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.operators.services import stop_activity
from trackside.workspace import materialize


def cluster_stops(
    raw_trips: DataFrame, n_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Return the ``stop_activity`` rows with a zero-based ``cluster`` label.

    The features are log traffic, the share of stopped trains and the share of trains with an
    alert, each standardised across all stops.
    """
    activity = materialize(stop_activity(raw_trips), "stop-activity")
    features = [F.log("n_rows"), F.col("stopped_share"), F.col("alert_share")]
    stats = activity.select(
        [F.struct(F.avg(col), F.stddev_pop(col)) for col in features]
    ).first()
    scaled_features = [
        (col - mean) / std for col, (mean, std) in zip(features, stats) if std
    ]
    if n_clusters == 1 or not scaled_features:
        return activity.withColumn("cluster", F.lit(0))
    features_df = activity.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(
        k=n_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
