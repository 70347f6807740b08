"""Cluster pairs into risk profiles using k-means on their four scores."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, dense_rank, lit, sqrt

from perilscope.config import PAIR_KEYS
from perilscope.operators.vulnerability import SCORE_SOURCE_COLUMNS
from perilscope.runtime import run_concurrently, materialize

# k-means converges to a local optimum, so run it with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)

# Initialization also depends on partitioning, so fix the partition count for reproducibility.
_NUM_PARTITIONS = 2


def cluster_risk_profiles(scored_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each fully scored pair a `cluster_id` and its distance to that cluster's centroid.

    Clusters are numbered from 0 in ascending order of the sum of their mean scores.
    """
    score_cols = list(SCORE_SOURCE_COLUMNS)
    features_df = materialize(
        scored_df.select(*PAIR_KEYS, *score_cols)
        .dropna()
        .repartition(_NUM_PARTITIONS, *PAIR_KEYS)
        .sortWithinPartitions(*PAIR_KEYS)
    ).withColumn("features", array_to_vector(array(*score_cols)))

    if features_df.isEmpty():
        clustered_df = features_df.withColumn("prediction", lit(0))
    else:
        estimators = [
            KMeans(k=num_clusters, seed=seed, tol=0.0, maxIter=500) for seed in SEEDS
        ]
        models = run_concurrently(
            scored_df.sparkSession,
            *(partial(estimator.fit, features_df) for estimator in estimators)
        )
        best_model = min(
            models,
            key=lambda model: (
                0 in model.summary.clusterSizes,
                round(model.summary.trainingCost, 9),
            ),
        )
        clustered_df = best_model.transform(features_df)

    centroid = [avg(name).over(Window.partitionBy("prediction")) for name in score_cols]
    squared_diffs = (
        F.pow(col(name) - mean, 2)
        for name, mean in zip(score_cols, centroid, strict=True)
    )
    distances_df = clustered_df.withColumns(
        {"centre_distance": sqrt(sum(squared_diffs)), "centre_sum": sum(centroid)}
    )
    cluster_id = dense_rank().over(Window.orderBy("centre_sum", "prediction")) - 1
    return distances_df.select(
        *PAIR_KEYS, *score_cols, cluster_id.alias("cluster_id"), "centre_distance"
    )
